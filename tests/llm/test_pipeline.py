import pytest

import corpus_pipeline
from tests.comparing import sort_rows, rows
from tests.llm.corpus import create_docs_df, junk, edge_case_rows, prose
from tillhouse.sources.scratch import Scratch


def write_benchmark(spark, output_dir) -> None:
    benchmark_df = spark.createDataFrame(
        [(1, prose(5000, 30)), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(output_dir / "benchmark.parquet"))


def test_each_stage_filters_expected_rows_and_preserves_columns(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    clean = [(n, prose(n), "en", "src0" if n % 10 else "src15") for n in range(200)]
    low_quality = [(300 + n, junk(n + 300)) for n in range(40)]
    duplicates = [(400, prose(1)), (401, prose(2) + " indeed"), (None, prose(3))]
    contaminated = [(500, f"{prose(500)} {prose(5000, 30)}")]
    edge_cases = [row for row in edge_case_rows() if row[0] not in (905, 907, -908)]
    docs_df = input_df = create_docs_df(
        spark, clean + low_quality + duplicates + contaminated + edge_cases
    )

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = Scratch(spark).stage(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage[name] = rows(docs_df, "doc_id")

    def expected_ids(*extra_ids: int | None) -> list[tuple]:
        return sort_rows(
            (doc_id,) for doc_id in (*range(200), None, 904, 906, *extra_ids)
        )

    assert ids_by_stage["quality_classifier"] == expected_ids(500, 400, 401, None, 904)
    assert ids_by_stage["jaccard_join"] == expected_ids(500)
    assert ids_by_stage["decontamination"] == expected_ids()
    assert (
        {(n,) for n in range(0, 200, 10)}
        <= set(ids_by_stage["source_mixing"])
        <= set(expected_ids())
    )
    assert ids_by_stage["sharding"] == ids_by_stage["source_mixing"]
    assert docs_df.select("shard", "slot").distinct().count() == docs_df.count()


@pytest.mark.parametrize(
    ("name", "removed"),
    [
        ("quality_classifier", [900, 901, 902]),
        ("jaccard_join", [904, None, 906]),
        ("decontamination", []),
        ("sharding", []),
    ],
)
def test_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, removed):
    write_benchmark(spark, tmp_path)
    near_duplicates = [
        (None, prose(903) + " too"),
        (906, edge_case_rows()[7][1] + " too"),
    ]
    corpus = [row for row in edge_case_rows() if row[0] != 905] + near_duplicates
    expected = [row[:1] for row in corpus]
    for doc_id in removed:
        expected.remove((doc_id,))
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, create_docs_df(spark, corpus), str(tmp_path)
    )
    assert rows(result_df, "doc_id") == sort_rows(expected)
    assert rows(result_df.select("row_key", "score").distinct()) == [("clash", "clash")]


def test_pipeline_outputs_distinct_documents_with_target_source_mix(spark, data_dir):
    sharded_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert len({row.text for row in sharded_rows}) == len(sharded_rows) > 0
    crawled_count = sum(
        int(row.source.removeprefix("src")) < 10 for row in sharded_rows
    )
    assert 0.35 < crawled_count / len(sharded_rows) < 0.48


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    stage_calls = []

    def drop_first(spark, docs_df, data_dir):
        stage_calls.append("first")
        return docs_df.where("doc_id > 0")

    def fail_once(spark, docs_df, data_dir):
        stage_calls.append("second")
        return docs_df.where(
            "doc_id > 1" if len(stage_calls) > 2 else "raise_error('stopped') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_first), ("second", fail_once)]
    )
    for name, size in (("data", 3), ("other", 4)):
        spark.range(size).toDF("doc_id").write.parquet(
            str(tmp_path / name / "documents.parquet")
        )

    def run_pipeline(name: str) -> list[tuple]:
        results = corpus_pipeline.run_resumably(
            spark, str(tmp_path / name), str(tmp_path / "work")
        )
        return rows(results["second"])

    with pytest.raises(Exception, match="stopped"):
        run_pipeline("data")
    assert run_pipeline("data") == [(2,)]
    assert stage_calls == ["first", "second", "second"]
    assert run_pipeline("other") == [(2,), (3,)]


def test_cli_prints_stage_counts_and_writes_shards(
    spark, tmp_path, monkeypatch, capsys
):
    spark.range(3, numPartitions=1).toDF("doc_id").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), f"{tmp_path}/shards"]
    )
    corpus_pipeline.main()
    assert capsys.readouterr().out == "sharding: 3 documents\n"
    assert rows(spark.read.parquet(f"{tmp_path}/shards"), "doc_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    create_docs_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
