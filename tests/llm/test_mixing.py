from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import sort_rows, rows
from tests.llm.corpus import create_docs_df, edge_case_rows, words
from tillhouse.llm import mixing
from tillhouse.llm.mixing import Recipe, leaf_quotas, mix_documents, select_mixture
from tillhouse.session import default_settings

SUPPLY_SCHEMA = "domain string, lang string, source string, tokens long"
NO_AUTOMATIC_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    quotas = {
        # A source's shortfall is covered by its sibling, leaving other quotas unchanged.
        ("a", "en", "scarce", 10): 20,
        ("a", "en", "ample", 9000): 880,
        ("a", "de", "ample", 9000): 300,
        # A language's shortfall is covered by the other language in the same domain.
        ("b", "en", "scarce", 50): 100,
        ("b", None, "ample", 9000): 275,
        ("b", None, "favoured", 9000): 825,
        # A domain's shortfall raises the other two domains' quotas from 1000 to 1200.
        ("c", "en", None, 300): 600,
    }
    supply = spark.createDataFrame(
        [*quotas, ("c", "en", "banned", 9000)], SUPPLY_SCHEMA
    )
    weights = {"lang": {"en": 3}, "source": {"favoured": 3, "banned": 0}}
    actual = leaf_quotas(supply, Recipe(weights=weights, max_epochs=2), 3000)
    assert rows(actual) == sort_rows((*leaf, quota) for leaf, quota in quotas.items())


def test_quotas_sum_to_budget_capped_at_available_tokens(spark):
    leaves = [(f"{n % 3}", f"{n % 7}", f"{n}", n) for n in range(1, 60)]
    supply = spark.createDataFrame(leaves, SUPPLY_SCHEMA)
    for budget, expected_total in ((1000, 1000), (10**12, 1770)):
        quotas = leaf_quotas(supply, Recipe(), budget).collect()
        assert sum(row.quota for row in quotas) == expected_total
        assert all(0 <= row.quota <= row.tokens for row in quotas)


def test_quotas_are_max_min_fair_across_100k_sources_in_one_language(spark):
    supply = spark.range(100_000).selectExpr(
        "'web' AS domain",
        "'en' AS lang",
        "string(id) AS source",
        "IF(id % 2 = 0, 4, 90) AS tokens",
    )
    quotas = leaf_quotas(supply, Recipe(), 1_000_000)
    assert rows(quotas.groupBy("tokens", "quota").count()) == [
        (4, 4, 50_000),
        (90, 16, 50_000),
    ]


def test_each_leaf_selects_full_epochs_then_shortest_prefix_meeting_quota(spark):
    corpus = [
        (n, "w " * (1 + n % 9), "en", "rare" if n % 6 == 0 else "big")
        for n in range(600)
    ]
    docs = create_docs_df(spark, corpus)
    selected = select_mixture(
        docs, Recipe({"rare": "books"}, budget=0.7, max_epochs=4, seed=7)
    )

    quota = round(0.7 * sum(len(words(row[1])) for row in corpus)) // 2
    epoch = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(3))).alias("epoch")
    candidates = docs.select("doc_id", "text", "source", epoch)
    tokens_by_source, expected = defaultdict(int), []
    for row in candidates.orderBy(
        "epoch", F.xxhash64(F.lit(7), "epoch", "doc_id")
    ).collect():
        if tokens_by_source[row.source] < quota:
            tokens_by_source[row.source] += len(words(row.text))
            expected.append((row.doc_id, row.epoch, quota))
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}
    assert rows(selected, "doc_id", "epoch", "leaf_quota") == sorted(expected)


def test_upsampling_preserves_columns_and_drops_rows_without_tokens(spark):
    docs = create_docs_df(spark, edge_case_rows())
    mixed = mix_documents(docs, Recipe(budget=2, max_epochs=2))
    assert mixed.columns == docs.columns
    expected = [row for row in edge_case_rows() if words(row[1])] * 2
    assert rows(mixed, "doc_id", "text", "lang", "source") == sort_rows(expected)


@pytest.mark.parametrize(("by_length", "room"), [(False, 10**6), (True, 0)])
def test_cutoffs_keep_exactly_the_rows_of_the_selected_documents(
    spark, monkeypatch, by_length, room
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_CUTOFF_BYTES", room)
    sources = ["big", "big", "big", "big", "rare", None, "banned"]
    corpus = [
        (n, "w " * (n % 9), "en" if n % 5 else None, sources[n % 7]) for n in range(400)
    ]
    corpus += [(doc_id, None, *leaf) for doc_id, _, *leaf in corpus[:60]]
    corpus += [(None, *rest) for _, *rest in corpus[:20]] + edge_case_rows()[:7]
    weights = {"source": {"banned": 0}}
    recipe = Recipe({"rare": "books"}, weights, budget=0.7, max_epochs=3, seed=3)
    docs = create_docs_df(spark, corpus)
    tokens = F.length("text") if by_length else None

    selected_keys = rows(
        select_mixture(docs, recipe, tokens), "doc_id", "lang", "source"
    )
    expected = [
        row for row in corpus for key in selected_keys if key == (row[0], *row[2:])
    ]
    with default_settings(spark, NO_AUTOMATIC_BROADCASTS):
        actual = rows(
            mix_documents(docs, recipe, tokens), "doc_id", "text", "lang", "source"
        )
    assert {expected.count(row) for row in corpus if row[1] and row[3] != "banned"} >= {
        0,
        1,
        2,
    }
    assert actual == sort_rows(expected)


def test_mixing_does_not_shuffle_text(spark, capsys):
    with default_settings(spark, NO_AUTOMATIC_BROADCASTS):
        mix_documents(
            create_docs_df(spark, edge_case_rows()[:7]), Recipe(budget=0.5)
        ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


@pytest.mark.parametrize("operator", [select_mixture, mix_documents])
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(create_docs_df(spark, []), Recipe()).collect() == []
