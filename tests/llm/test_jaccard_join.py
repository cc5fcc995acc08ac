import random
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_matches_sql, sort_rows, rows
from tests.llm.corpus import create_docs_df, lower, edge_case_rows, prose, words
from tillhouse.llm import queries, signature_tree
from tillhouse.llm.blocks import Ragged
from tillhouse.llm.jaccard_join import (
    SimilarityConfig,
    near_duplicate_groups,
    similar_documents,
)
from tillhouse.queries.definitions import load_query_sql

SMALL_PARTITION_CONFIG = SimilarityConfig(part_sets=4)


def shingle_set(text: str | None) -> frozenset:
    tokens = words(lower(text))
    return frozenset(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
    )


def meets_jaccard_threshold(
    left: frozenset, right: frozenset, percent: int = 75
) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def make_near_threshold_corpus() -> list[tuple]:
    rng, texts = random.Random(5), []
    for cluster_id, size in enumerate((60, 12, 3)):
        for _ in range(size):
            edited = prose(cluster_id, 80).split()
            for i in rng.sample(range(80), rng.randint(1, 3)):
                edited[i] = rng.choice(["foo", "BAR", "bar"])
            texts.append(" ".join(edited))
    chain_words = prose(7, 200).split()
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 120, 10)]
    base_words = prose(8, 50).split()
    texts += [
        " ".join(base_words[:44]),
        " ".join(base_words[:34]),
        " ".join(base_words[:26]),
    ]
    texts += ["ONE", "a b", "a\nB ", "b a", "a a a a a", "a a a a a a a", texts[0]]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *edge_case_rows(),
        (950, prose(903)),
        (951, edge_case_rows()[7][1] + " more"),
    ]


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_tree_traversal_finds_exactly_the_similar_pairs(percent):
    rng = random.Random(percent)
    sets = [frozenset(rng.sample(range(12), rng.randint(1, 11))) for _ in range(120)]
    sizes = np.array([len(members) for members in sets])
    flat = Ragged.of_sizes(np.array([x for members in sets for x in members]), sizes)
    tree = signature_tree.build_tree(signature_tree.build_exact_leaves(flat))
    actual = [
        tuple(sorted(pair[:2]))
        for pair in signature_tree.similar_pairs(tree, tree, percent)
    ]
    pairs = combinations(range(len(sets)), 2)
    assert sorted(actual) == [
        (a, b) for a, b in pairs if meets_jaccard_threshold(sets[a], sets[b], percent)
    ]


@pytest.mark.parametrize("size", [4, 32, 40, 128, 132, 168, 4000])
def test_hashed_bitmaps_keep_pair_at_threshold_and_prune_disjoint_sets(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, 20 * size, np.uint64)
    sets = [hashes[: size * 3 // 4], *hashes.reshape(20, size)]
    flat = Ragged.of_sizes(
        np.concatenate(sets), np.array([len(members) for members in sets])
    )
    is_candidate = signature_tree.has_candidate_match(
        signature_tree.build_hashed_bitmaps(flat), flat.sizes, 75
    )
    assert is_candidate.tolist() == [True, True] + [False] * 19


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SMALL_PARTITION_CONFIG])
def test_groups_match_brute_force(spark, similarity):
    corpus = make_near_threshold_corpus()
    sets = [shingle_set(row[1]) for row in corpus]
    groups = [{index} for index in range(len(corpus))]
    for a, b in combinations(range(len(corpus)), 2):
        if meets_jaccard_threshold(sets[a], sets[b]):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged

    def min_doc_id(group: set[int]) -> int:
        return min(
            corpus[member][0] for member in group if corpus[member][0] is not None
        )

    expected = [
        (r[0], len(s), min_doc_id(g), len(g)) for r, s, g in zip(corpus, sets, groups)
    ]
    actual = near_duplicate_groups(create_docs_df(spark, corpus), similarity).drop(
        "row_key", "leads"
    )
    assert rows(actual) == sort_rows(expected)


def test_similarity_join_finds_all_similar_pairs_of_distinct_texts(spark):
    corpus = [row for row in make_near_threshold_corpus() if row[0] is not None]
    canonical_ids = {}
    for doc_id, text, *_ in sorted(corpus, key=lambda row: row[0]):
        canonical_ids.setdefault(shingle_set(text), doc_id)
    pairs, membership = similar_documents(
        create_docs_df(spark, corpus), SMALL_PARTITION_CONFIG
    )
    assert rows(pairs) == sorted(
        (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
        if meets_jaccard_threshold(a, b)
    )
    assert rows(membership) == sorted(
        (row[0], canonical_ids[shingle_set(row[1])]) for row in corpus if words(row[1])
    )


def test_query_matches_reference_sql(spark, data_dir, duck):
    sql = load_query_sql("jaccard_join", queries.SQL_FOLDER)
    assert_matches_sql(queries.jaccard_join(spark, data_dir), duck, sql)


def test_empty_input_returns_empty_result(spark):
    assert near_duplicate_groups(create_docs_df(spark, [])).collect() == []
