from collections import Counter, defaultdict
from functools import cache
from math import log10
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tests.comparing import sort_rows, rows
from tests.llm.corpus import create_docs_df, lower, edge_case_rows, prose, words
from tillhouse.llm import ppm, queries

CORPUS = [(n, prose(n)) for n in range(30)] + [(31, "zq Zq qz ÿ~"), *edge_case_rows()]


def context_byte_pairs(text: str | None, order: int) -> list[tuple[bytes, int]]:
    encoded = b"\t" * order + " ".join(words(lower(text))).encode() + b"\n"
    return [(encoded[i - order : i], encoded[i]) for i in range(order, len(encoded))]


def train_reference_ppm(texts: list[str | None], order: int):
    """Train a byte-level PPM-C model with update exclusion and symbol exclusion.

    Return a function that computes the log10 probability of a text.
    """
    trie = defaultdict(Counter)
    for text in texts:
        for context, byte in context_byte_pairs(text, order):
            for start in range(order + 1):
                trie[context[start:]][byte] += 1
                if trie[context[start:]][byte] > 1:
                    break

    @cache
    def probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                b: count
                for b, count in trie[context[start:]].items()
                if b not in excluded
            }
            if byte in counts:
                return escape_prob * counts[byte] / (sum(counts.values()) + len(counts))
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
                excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        log10(probability(*pair)) for pair in context_byte_pairs(text, order)
    )


def test_query_matches_reference_unigram_and_ppm_models(spark, tmp_path):
    create_docs_df(spark, CORPUS).write.parquet(str(tmp_path / "documents.parquet"))

    def is_held_out(doc_id: int | None) -> bool | None:
        return None if doc_id is None else crc32(str(doc_id).encode()) % 7 == 2

    train_texts = [row[1] for row in CORPUS if is_held_out(row[0]) is False]
    counts = Counter(
        token for text in train_texts for token in [*words(lower(text)), None]
    )
    score = train_reference_ppm(train_texts, 4)
    total = counts.total()

    def reference_row(doc_id: int | None, text: str | None) -> tuple:
        freqs = [counts[token] for token in [*words(lower(text)), None]]
        unigram_score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in freqs
        )
        return (
            doc_id,
            is_held_out(doc_id),
            len(freqs),
            sum(map(bool, freqs)),
            total,
            unigram_score,
            score(text),
        )

    actual = rows(queries.language_model_scores(spark, tmp_path).drop("bits_per_byte"))
    assert actual == [
        pytest.approx(row)
        for row in sort_rows(reference_row(*row[:2]) for row in CORPUS)
    ]


@pytest.mark.parametrize(("order", "max_common"), [(2, 0), (3, 200)])
def test_rare_ngrams_scored_via_join_match_reference(spark, order, max_common):
    score = train_reference_ppm([text for _, text in CORPUS[:20]], order)
    is_training = F.col("doc_id").between(0, 19)
    actual = ppm.score_with_ppm(
        create_docs_df(spark, CORPUS), is_training, order, max_common
    )
    expected = sort_rows((row[0], score(row[1])) for row in CORPUS)
    assert rows(actual, "doc_id", "score") == [pytest.approx(row) for row in expected]


def test_saved_models_are_additive_and_score_another_corpus(spark, tmp_path):
    for batch in (CORPUS[:10], CORPUS[10:20]):
        ppm.train_ppm(create_docs_df(spark, batch), 3).write.parquet(
            str(tmp_path), mode="append"
        )
    model = spark.read.parquet(str(tmp_path))
    held_out_docs = create_docs_df(spark, CORPUS[20:])

    score = train_reference_ppm([text for _, text in CORPUS[:20]], 3)
    expected = sort_rows((row[0], score(row[1])) for row in CORPUS[20:])
    actual = ppm.score_with_ppm(held_out_docs, order=3, model=model)
    assert rows(actual, "doc_id", "score") == [pytest.approx(row) for row in expected]
    with pytest.raises(ValueError, match="order 4"):
        ppm.score_with_ppm(held_out_docs, model=model)


def test_next_byte_probabilities_sum_to_one_for_any_context(spark):
    def pack_key(context: bytes, byte: int) -> int:
        return int.from_bytes(context) << 8 | byte

    counts = Counter(pack_key(*pair) for pair in context_byte_pairs(prose(1, 300), 4))
    for context in (b"the ", b"zzhe", b"zzze", b"zzzz"):
        counts.update(
            dict.fromkeys((pack_key(context, byte) for byte in range(256)), 0)
        )
    counts_df = spark.createDataFrame(list(counts.items()), "key long, count long")
    scores = ppm.score_grams(counts_df.withColumn("seen", F.col("count")), 4)
    totals = scores.groupBy(F.shiftright("key", 8)).agg(
        F.count("*"), F.sum(10 ** F.col("score"))
    )
    assert [total for _, n, total in totals.collect() if n == 256] == [
        pytest.approx(1)
    ] * 4


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored = ppm.score_with_ppm(
        create_docs_df(spark, [(1, " a  B "), (2, None)]), F.lit(False)
    )
    assert rows(scored, "n_bytes", "bits_per_byte") == [
        (size, pytest.approx(8)) for size in (1, 4)
    ]


def test_empty_input_returns_empty_result(spark, tmp_path):
    create_docs_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.language_model_scores(spark, tmp_path).collect() == []
