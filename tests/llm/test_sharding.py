from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import sort_rows, rows
from tests.llm.corpus import create_docs_df, edge_case_rows
from tillhouse.llm.sharding import (
    assign_shards,
    build_balanced_tree,
    make_group,
    compute_placement,
    plan_moves,
    make_shard,
    write_shards,
)

NUM_KEYS = 30_000


def count_shard_moves(spark, old_tree, new_tree) -> Counter:
    """Count keys per (old shard, new shard) pair, including keys that do not move."""
    shard_cols = (
        compute_placement(F.col("id"), tree)["shard"].alias(name)
        for name, tree in zip("ab", (old_tree, new_tree))
    )
    counts_df = spark.range(NUM_KEYS).select(*shard_cols).groupBy("a", "b").count()
    return Counter({(a, b): count for a, b, count in counts_df.collect()})


def make_shard_tree(first_shard_weight: float, rack_weight: float | None = None):
    first_rack = make_group(
        "a",
        [make_shard(0, first_shard_weight), make_shard(1), make_shard(9, 0)],
        rack_weight,
    )
    west = make_group("west", [first_rack, make_group("b", [make_shard(2, 2)])], 4)
    return [
        west,
        make_group("east", [make_group("a", [make_shard(3), make_shard(4, 3)])]),
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    fractions = {
        a: count / NUM_KEYS
        for (a, _), count in count_shard_moves(
            spark, make_shard_tree(1), make_shard_tree(1)
        ).items()
    }
    assert fractions == pytest.approx(
        {0: 1 / 8, 1: 1 / 8, 2: 2 / 8, 3: 1 / 8, 4: 3 / 8}, abs=0.01
    )


def test_weight_change_rebalances_only_affected_subtree(spark):
    def get_moves(new_tree) -> set:
        return {
            (a, b)
            for a, b in count_shard_moves(spark, make_shard_tree(1), new_tree)
            if a != b
        }

    assert get_moves(make_shard_tree(3, rack_weight=2)) == {(1, 0)}
    assert get_moves(make_shard_tree(3)) == {(1, 0), (2, 0), (2, 1)}


@pytest.mark.parametrize("shards", [1, 2, 7, 24])
def test_adding_shard_moves_rows_only_to_new_shard(spark, shards):
    move_counts = count_shard_moves(
        spark, build_balanced_tree(shards), build_balanced_tree(shards + 1)
    )
    assert {a for a, _ in move_counts} == set(range(shards))
    assert {b for a, b in move_counts if a != b} == {shards}


def test_plan_moves_returns_exactly_the_reassigned_rows(spark):
    moves_df = plan_moves(
        spark.range(NUM_KEYS).toDF("doc_id"), make_shard_tree(1), make_shard_tree(3)
    )
    expected = {
        (a, b): count
        for (a, b), count in count_shard_moves(
            spark, make_shard_tree(1), make_shard_tree(3)
        ).items()
        if a != b
    }
    assert Counter(rows(moves_df, "old.shard", "new.shard")) == expected
    assert (
        plan_moves(
            create_docs_df(spark, edge_case_rows()),
            make_shard_tree(1),
            make_shard_tree(1),
        ).collect()
        == []
    )


def test_written_shards_have_all_rows_and_contiguous_slots(spark, tmp_path):
    corpus = [(n, f"text {n}") for n in range(700)] + edge_case_rows()
    docs_df = create_docs_df(spark, corpus)
    write_shards(
        assign_shards(docs_df, build_balanced_tree(6)), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))

    assert rows(written_df, "doc_id", "text") == sort_rows(row[:2] for row in corpus)
    assert rows(written_df.select("row", "offset", "draw").distinct()) == [
        ("clash",) * 3
    ]
    assignments = rows(written_df, "shard", "slot", "doc_id")
    shard_sizes = Counter(shard_id for shard_id, _, _ in assignments)
    assert [row[:2] for row in assignments] == [
        (n, slot) for n in range(6) for slot in range(shard_sizes[n])
    ]
    repartitioned_df = assign_shards(docs_df.repartition(5), build_balanced_tree(6))
    assert rows(repartitioned_df, "shard", "slot", "doc_id") == assignments


def test_empty_input_returns_empty_result_and_empty_tree_raises(spark):
    assert (
        assign_shards(create_docs_df(spark, []), build_balanced_tree(3)).collect() == []
    )
    with pytest.raises(ValueError):
        assign_shards(create_docs_df(spark, []), build_balanced_tree(0))
