"""Tests for secret scanning. All credentials are synthetic test values."""

import random
import string

import pytest
from pyspark.sql import functions as F

from tests.comparing import sort_rows, rows
from tests.llm.corpus import create_docs_df, edge_case_rows, prose
from tillhouse.llm import secret_scan

FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)


def make_labelled_candidate(seed: int) -> tuple[str, str, bool]:
    """Return a line containing one candidate, its file path, and whether the candidate is a secret."""
    rng = random.Random(seed)
    digest = "".join(rng.choices("0123456789abcdef", k=rng.choice([20, 32, 40])))
    token = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 40))
    )
    identifier = "".join(
        rng.choices(["Access", "Client", "Manager", "Request", "Service"], k=4)
    )
    return [
        (f'token = "{digest}"', "app/main.py", True),
        (f"dbPassword: {token}", "deploy/prod.yaml", True),
        (f"commit = {digest}", "app/main.py", False),
        (f"dbPassword: {token}", "tests/login.py", False),
        (f"token = {identifier}", "app/main.py", False),
    ][seed % 5]


def test_candidate_offsets_are_exact_including_edge_cases(spark):
    text = "é\U0001f600 pwd='hunter2222' plainword long_setting_name_key = abcd1234efgh==\nshort=1"
    corpus = [(1, text), (1, text), (None, "a=12345678", None, None), *edge_case_rows()]
    candidates_df = secret_scan.find_candidates(create_docs_df(spark, corpus))
    expected_values = ["hunter2222", "long_setting_name_key", "abcd1234efgh=="]
    *matches, (_, start, end, _, _) = rows(
        candidates_df, "doc_id", "start", "end", "candidate", "before"
    )
    assert [row[:4] for row in matches] == [
        (None, 2, 10, "12345678"),
        *(
            (1, text.index(value), text.index(value) + len(value), value)
            for value in expected_values
        ),
    ]
    assert matches[-1][4] == "long_setting_name_key = "
    assert (start, end) == (0, 200_000)


def test_feature_columns_have_expected_values(spark):
    fields = "getUser42xQ", 'apiKey = "', None, "a/tests/b", None
    finding_df = spark.createDataFrame([fields], FINDINGS_SCHEMA)
    features = finding_df.withColumns(
        secret_scan.build_feature_columns(["get", "use", "user"])
    ).first()
    assert (features.length, features.transitions) == (11, 6 / 11)
    assert features.dictionary_coverage == pytest.approx(7 / 11)
    assert (features.assigned, features.secret_name, features.harmless_name) == (
        1,
        1,
        0,
    )
    assert (features.harmless_path, features.sensitive_path) == (1, 0)


def test_forest_detects_held_out_secrets_without_false_positives(spark):
    examples = [make_labelled_candidate(seed) for seed in range(600)]
    corpus = [
        (n, f"{prose(n, 9)} {x[0]} {prose(n, 9)}", "en", x[1])
        for n, x in enumerate(examples)
    ]
    training_df = secret_scan.find_candidates(create_docs_df(spark, corpus[:400]))
    forest = secret_scan.train_secret_forest(
        training_df.withColumn("is_secret", F.col("doc_id") % 5 < 2),
        secret_scan.corpus_dictionary(create_docs_df(spark, corpus), 50),
    )
    findings_df = secret_scan.scan_secrets(
        create_docs_df(spark, corpus[400:] + edge_case_rows()), forest
    )
    assert rows(findings_df, "doc_id") == [
        (n,) for n in range(400, 600) if examples[n][2]
    ]
    assert "Python" not in findings_df._jdf.queryExecution().executedPlan().toString()


def test_masking_replaces_only_secrets_and_preserves_all_rows(spark):
    feature_aliases = {
        name: f"f{i}" for i, name in enumerate(secret_scan.build_feature_columns([]))
    }
    forest = secret_scan.SecretForest(
        "{secret_name} - {harmless_path}".format(**feature_aliases), ("key",)
    )
    text = "é\U0001f600 pwd='hunter2222' commit = hunter2222\ntoken: abcd1234efgh=="
    masked_text = "é\U0001f600 pwd='<SECRET>' commit = hunter2222\ntoken: <SECRET>"
    secret_rows = [
        (1, text, "en", "app"),
        (1, text, "en", "app"),
        (None, text, None, None),
    ]
    benign_rows = [(1, text, "en", "tests"), *edge_case_rows()]
    docs_df = create_docs_df(spark, secret_rows + benign_rows)

    masked_df = secret_scan.mask_secrets(docs_df, forest)
    assert masked_df.columns == docs_df.columns
    expected = [
        (doc_id, masked_text, *rest) for doc_id, _, *rest in secret_rows
    ] + benign_rows
    actual = rows(masked_df, "doc_id", "text", "lang", "source", "row", "path")
    assert actual == sort_rows((*row, "clash", "clash") for row in expected)
    assert secret_scan.mask_secrets(create_docs_df(spark, []), forest).collect() == []


def test_scan_flags_all_candidates_without_labels_and_handles_empty_input(spark):
    unlabelled_df = spark.createDataFrame([(None,) * 5], FINDINGS_SCHEMA)
    forest = secret_scan.train_secret_forest(unlabelled_df)
    findings_df = secret_scan.scan_secrets(
        create_docs_df(spark, [(1, "a=12345678")]), forest
    )
    assert rows(findings_df, "score") == [(1,)]
    assert secret_scan.scan_secrets(create_docs_df(spark, []), forest).collect() == []
