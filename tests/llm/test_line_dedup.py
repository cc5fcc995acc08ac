import random

import pytest

from tests.comparing import assert_matches_sql, sort_rows, rows
from tests.llm.corpus import create_docs_df, lower, edge_case_rows
from tillhouse.llm import queries
from tillhouse.llm.documents import WHITE_SPACE
from tillhouse.llm.line_dedup import SeenLineStore, dedup_lines
from tillhouse.queries.definitions import load_query_sql


def reference_dedup_lines(corpus: list[tuple]) -> list[tuple]:
    def key(line: str) -> str:
        return lower(line.strip(WHITE_SPACE))

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text, *_ in corpus]
    min_ids = {}
    for doc_id, lines in sorted(row for row in doc_lines if row[0] is not None):
        for line in lines:
            min_ids.setdefault(key(line), doc_id)
    results = []
    for doc_id, lines in doc_lines:
        retained = [
            x
            for x in lines
            if doc_id is None or len(key(x)) < 10 or min_ids[key(x)] == doc_id
        ]
        results.append(
            (doc_id, "\n".join(retained), len(lines), len(lines) - len(retained))
        )
    return sort_rows(results)


def test_keeps_duplicate_lines_only_in_document_with_smallest_id(spark):
    rng = random.Random(4)
    pool = ["", "nine char", "ten chars!", "\tTEN Chars! \r"]
    pool += ["ÉÉÉÉÉÉÉÉÉA", "éééééééééa", "ÉÉÉÉÉÉÉÉÉa"]
    pool += ["\U0001f600" * 9, " ten chars!", *(f"line number {n}" for n in range(40))]
    corpus = [
        (n, "\n".join(rng.choices(pool, k=5))) for n in rng.sample(range(-30, 60), 60)
    ]
    corpus += [
        *edge_case_rows(),
        (None, "ten chars!"),
        (904, "ten chars!"),
        (999, edge_case_rows()[7][1]),
    ]
    assert rows(
        dedup_lines(create_docs_df(spark, corpus), batches=3, fanout=2)
    ) == reference_dedup_lines(corpus)


def test_query_matches_reference_sql(spark, data_dir, duck):
    sql = load_query_sql("line_dedup", queries.SQL_FOLDER)
    assert_matches_sql(queries.line_dedup(spark, data_dir), duck, sql)


def test_seen_lines_persist_across_restarts_compactions_and_replays(spark, tmp_path):
    def run_batch(batch: int) -> list[tuple]:
        text = "\n".join(f"first seen in batch {n}" for n in range(batch + 1))
        store = SeenLineStore(
            spark, str(tmp_path / "it's a folder"), buckets=2, fanout=2
        )
        return rows(
            store.dedup_batch(create_docs_df(spark, [(-batch, text)]), batch),
            "text",
            "n_dropped",
        )

    for batch in (0, 1, 2, 3, 4, 1):
        assert run_batch(batch) == [(f"first seen in batch {batch}", batch)]
    assert (tmp_path / "it's a folder" / "batches-0-to-3-in-2-buckets").exists()
    with pytest.raises(FileNotFoundError, match="Batch 5"):
        run_batch(6)


def test_runs_before_covers_each_earlier_batch_once_with_bounded_run_count(
    spark, tmp_path
):
    store = SeenLineStore(spark, str(tmp_path), buckets=1, fanout=4)
    for batch in (0, 1, 4, 63, 1000):
        runs = list(store.runs_before(batch))
        covered = [
            index * 4**level + n for level, index in runs for n in range(4**level)
        ]
        assert sorted(covered) == list(range(batch)) and len(runs) <= 15


def test_empty_input_returns_empty_result(spark):
    assert dedup_lines(create_docs_df(spark, []), batches=2).collect() == []
