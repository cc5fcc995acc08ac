import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb
from statistics import median_low

from pyspark.sql import functions as F

from tests.comparing import sort_rows, rows
from tests.llm.corpus import create_docs_df, junk, edge_case_rows, prose, words
from tillhouse.llm import quality_rules

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id long, quality int"


def reference_text_statistics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "A\n", "\n", "<#> ", " \n"]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(0, 150, 2)]
    corpus = [*enumerate([*texts, "a " * 8, "a " * 9]), *edge_case_rows()]
    stats_df = quality_rules.text_statistics(create_docs_df(spark, corpus))
    expected = [(row[0], *reference_text_statistics(row[1])) for row in corpus]
    assert rows(stats_df, "doc_id", *COUNT_COLUMNS) == sort_rows(expected)


def reference_tolerated_errors(trials: int, significance: Fraction) -> int:
    """Return the largest error count that passes an exact binomial test at 5% risk, or -1 if none does."""
    terms = (comb(trials, k) * 19 ** (trials - k) for k in range(trials // 20 + 1))
    return sum(total <= significance * 20**trials for total in accumulate(terms)) - 1


def test_tolerated_errors_match_exact_binomial(spark):
    expected = [
        (n, reference_tolerated_errors(n, Fraction(1, 80)))
        for n in (0, 1, 85, 86, 300, 16_000)
    ]
    trials_df = spark.createDataFrame(expected, "n long, errors long")
    result_df = trials_df.select(
        "n", quality_rules.tolerated_errors(F.col("n"), 0.05, 1 / 80)
    )
    assert rows(result_df) == expected


def test_cutoffs_apply_per_stratum_only_when_supported_by_labels(spark):
    def make_symbol_heavy_text(seed: int) -> str:
        return prose(seed) + " <>" * 7

    generators = {
        "en": prose,
        "code": make_symbol_heavy_text,
        None: prose,
        "rare": prose,
        "unlabelled": prose,
    }
    corpus, labels = [], []
    for lang, make_text in generators.items():
        for i in range(10 if lang == "rare" else 160):
            doc_id, is_good = 1000 + len(corpus), i % 5 > 0
            junk_text = junk(doc_id) if i % 2 else make_symbol_heavy_text(doc_id)
            corpus.append(
                (doc_id, make_text(doc_id) if is_good else junk_text, lang, "web")
            )
            labels.append((doc_id, None if lang == "unlabelled" else int(is_good)))
    noisy_labels = [(None, 1), (904, 0), (904, 1), labels[0]]
    results = quality_rules.apply_quality_rules(
        create_docs_df(spark, corpus + edge_case_rows()),
        spark.createDataFrame(labels + noisy_labels, LABELS_SCHEMA),
    ).collect()

    kept_by_id = {row.doc_id: row.kept for row in results}
    passes_base_rules = {row.doc_id: not row.base_failed for row in results}
    for (doc_id, _, lang, _), (_, is_good) in zip(corpus, labels):
        if lang in ("en", None):
            assert kept_by_id[doc_id] == bool(is_good)
        elif lang == "code":
            assert kept_by_id[doc_id] or not is_good
        else:
            assert kept_by_id[doc_id] == passes_base_rules[doc_id]
    assert len(results) == len(corpus) + len(edge_case_rows())
    assert [kept_by_id[doc_id] for doc_id in (900, 901, 902, 907)] == [False] * 4
    assert [kept_by_id[doc_id] for doc_id in (None, 904, 906)] == [True] * 3


def test_false_rejection_rate_is_within_risk_bound_in_all_strata(spark):
    # Good documents are uniform on [0, 1). Junk overlaps them heavily, which favours stricter cutoffs.
    rng, strata = random.Random(2), range(40)
    samples = [
        (stratum, rng.random() if is_good else rng.uniform(0.7, 1), is_good)
        for stratum in strata
        for is_good in (0, 1) * 400
    ]
    samples_df = spark.createDataFrame(
        [(n, *row, False) for n, row in enumerate(samples)],
        "doc_id long, stratum int, x double, quality int, base_failed boolean",
    )
    rule = quality_rules.Rule("x", "x", lenient=1.0, strict=0.5)
    max_errors = reference_tolerated_errors(400, Fraction(1, 20 * len(strata)))

    def reference_level(stratum: int) -> int:
        stratum_samples = [row[1:] for row in samples if row[0] == stratum]
        rejected = [
            Counter(is_good for x, is_good in stratum_samples if x > 1 - n / 200)
            for n in range(101)
        ]
        gains = {
            n: counts[0] - counts[1]
            for n, counts in enumerate(rejected)
            if counts[1] <= max_errors
        }
        return median_low(n for n, gain in gains.items() if gain == max(gains.values()))

    calibrations = (
        quality_rules.calibrate(samples_df, samples_df, rules=[rule])
        .orderBy("stratum")
        .collect()
    )
    assert [row.level for row in calibrations] == list(map(reference_level, strata))
    false_rejection_rates = [1 - row.cutoffs.x for row in calibrations if row.level]
    assert len(false_rejection_rates) > 35 and max(false_rejection_rates) <= 0.05


def test_empty_input_returns_empty_result(spark):
    empty_labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    assert (
        quality_rules.apply_quality_rules(
            create_docs_df(spark, []), empty_labels_df
        ).collect()
        == []
    )
