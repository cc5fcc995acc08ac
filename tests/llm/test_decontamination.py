import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import sort_rows, rows
from tests.llm.corpus import create_docs_df, edge_case_rows, prose
from tillhouse.llm import queries, seed_join
from tillhouse.llm.blocks import mixed
from tillhouse.llm.decontamination import TilingConfig, find_leaks
from tillhouse.llm.tiling import greedy_tiles

ITEMS_SCHEMA = "item_id long, text string"
TOKENS = st.lists(st.integers(1, 3), max_size=25)


def reference_tiles(item: list, text: list, min_match: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []
    for length in range(len(item), min_match - 1, -1):
        for item_start in range(len(item) - length + 1):
            for text_start in range(len(text) - length + 1):
                if (
                    item[item_start : item_start + length]
                    == text[text_start : text_start + length]
                ):
                    tiles.append((item_start, text_start, length))
                    item[item_start : item_start + length] = [
                        "tiled in the item"
                    ] * length
                    text[text_start : text_start + length] = [
                        "tiled in the text"
                    ] * length
    return tiles


@settings(deadline=None, database=None, max_examples=300)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, text, min_match):
    hashed = (mixed(np.array(tokens, np.uint64)) for tokens in (item, text))
    assert greedy_tiles(*hashed, min_match) == reference_tiles(item, text, min_match)


@pytest.mark.parametrize("tiling", [TilingConfig(), TilingConfig(part_tokens=50)])
def test_finds_verbatim_reordered_and_obfuscated_items(spark, tiling):
    item = [f"w{n}" for n in range(40)]

    def make_passage(*spans: tuple[int, int]) -> str:
        return f" {prose(1, 7)} ".join(
            " ".join(item[start:end]) for start, end in spans
        )

    benchmark = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (2, "la " * 30),
        (None, prose(904)),
    ]
    benchmark += [(3, None), (4, ""), (5, "one")]
    corpus = [
        (1, f"{prose(2, 30_000)} {make_passage((0, 40))}"),
        (2, make_passage((30, 40), (0, 12), (12, 30))),
        (3, "!! ".join(item).upper()),
        (4, make_passage((0, 20))),
        (5, make_passage((0, 19), (0, 19), (30, 34))),
        (6, "la " * 100_000),
        (7, "la " * 14),
        (None, make_passage((0, 40))),
        *edge_case_rows(),
    ]
    leaks = find_leaks(
        create_docs_df(spark, corpus),
        spark.createDataFrame(benchmark, ITEMS_SCHEMA),
        tiling,
    )
    assert rows(leaks, "doc_id", "item_id", "coverage", "tiles") == [
        (None, 1, 1.0, [(0, 0, 40)]),
        (1, 1, 1.0, [(0, 30_000, 40)]),
        (2, 1, 1.0, [(0, 17, 12), (12, 36, 18), (30, 0, 10)]),
        (3, 1, 1.0, [(0, 0, 40)]),
        (4, 1, 0.5, [(0, 0, 20)]),
        (6, 2, 1.0, [(0, 0, 30)]),
        *[(904, None, 1.0, [(0, 0, 60)])] * 2,
    ]


@pytest.mark.parametrize("bitmap_words", [1, seed_join.MAX_BITMAP_WORDS])
def test_join_finds_all_leaks_when_items_share_a_template(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(seed_join, "MAX_BITMAP_WORDS", bitmap_words)
    rng = random.Random(3)
    template = "which of these is the right answer".split()
    items = [template + [f"w{n}x{i}" for i in range(4 + n)] for n in range(16)]

    def sample(item: list[str]) -> list[str]:
        return [*item[rng.randrange(len(item)) :][: rng.randint(2, 8)], "and"]

    texts = [
        template * (n % 2) + sample(item) + sample(item)
        for n, item in enumerate(items * 4)
    ]
    texts.append([word for item in items for word in item])
    expected = [
        (doc_id, item_id, sorted(tiles))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (tiles := reference_tiles(item, text, 3))
        and 2 * sum(t[2] for t in tiles) >= len(item)
    ]
    docs = create_docs_df(spark, list(enumerate(map(" ".join, texts))))
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    ).coalesce(1)
    leaks = find_leaks(docs, benchmark, TilingConfig(min_match=3, part_tokens=60))
    assert rows(leaks, "doc_id", "item_id", "tiles") == sort_rows(expected)


def test_query_evaluates_rows_with_null_or_duplicate_ids_independently(spark, tmp_path):
    item = prose(1, 30)
    corpus = [
        (None, item),
        (None, prose(2)),
        (1, item),
        (1, item),
        (1, prose(3)),
        (2, None),
    ]
    create_docs_df(spark, corpus).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = spark.createDataFrame([(None, item)], ITEMS_SCHEMA).coalesce(1)
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    clean, leaked = (False, 0, 0.0), (True, 1, 1.0)
    assert rows(queries.decontamination(spark, tmp_path)) == sort_rows(
        (doc_id, *(leaked if text == item else clean)) for doc_id, text in corpus
    )


def test_query_flags_every_document_containing_a_benchmark_item(spark, data_dir, duck):
    exact_match_sql = (
        "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    flags_by_id = dict(
        rows(queries.decontamination(spark, data_dir), "doc_id", "contaminated")
    )
    expected = {doc_id for (doc_id,) in duck.sql(exact_match_sql).fetchall()}
    assert expected and all(flags_by_id[doc_id] for doc_id in expected)
    assert sum(flags_by_id.values()) < 0.05 * len(flags_by_id)


def test_empty_input_on_either_side_returns_empty_result(spark):
    benchmark = spark.createDataFrame([(1, prose(1))], ITEMS_SCHEMA)
    assert find_leaks(create_docs_df(spark, []), benchmark).collect() == []
    assert (
        find_leaks(
            create_docs_df(spark, []), benchmark, TilingConfig(part_tokens=1)
        ).collect()
        == []
    )
    assert (
        find_leaks(create_docs_df(spark, [(1, prose(1))]), benchmark.limit(0)).collect()
        == []
    )
