"""Tests for the physical plan properties that determine whether a job scales to large data."""

import re
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import keyed, records, silver
from tillhouse.operators.catalog import prepare_catalog
from tillhouse.operators.validation import check_records
from tillhouse.queries.index import all_queries
from tillhouse.schemas import RAW_RECORDS, SALES
from tillhouse.session import default_settings
from tillhouse.sources.dataset import read_table

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df: DataFrame) -> str:
    with default_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "9999"}
    ):
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan")[0]
        )


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def get_executed_plans(
    spark: SparkSession, query_name: str, data_dir: str
) -> list[str]:
    """Run a query and return the final plan of each execution, including intermediate tables."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    job_label = uuid4().hex
    spark.sparkContext.setJobDescription(job_label)
    settings = {
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "9999",
    }
    with default_settings(spark, settings):
        all_queries()[query_name](spark, data_dir).write.format("noop").mode(
            "append"
        ).save()
    spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    recent_runs = status_store.executionsList().takeRight(50)
    query_runs = (
        run
        for run in map(recent_runs.apply, range(recent_runs.size()))
        if run.description() == job_label
    )
    return [
        run.physicalPlanDescription().split("== Initial Plan")[0] for run in query_runs
    ]


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("parse_csv_records", 0),
        ("classify_rows", 0),
        ("classify_records", 1),
        ("file_counters", 1),
    ],
)
def test_validation_avoids_python_udfs_and_extra_shuffles(
    spark, data_dir, name, most_shuffles
):
    result_df = all_queries()[name](spark, data_dir)
    assert count_shuffles(result_df) <= most_shuffles
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(result_df)
    )


def test_file_is_split_into_records_only_once(spark, data_dir):
    result_df = all_queries()["parse_csv_records"](spark, data_dir)
    assert get_physical_plan(result_df).count("regexp_extract_all(cast(content") == 1


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("kpis_overall", "valor_total"),
        ("sales_by_category", "categoria,valor_total"),
        ("audit_duplicate_sales", "origem,venda_id_origem"),
        ("reconcile_notifications", "bucket_name,object_key"),
    ],
)
def test_scans_prune_unused_columns(spark, data_dir, name, columns):
    plan = re.sub(
        r"#\d+L?", "", get_physical_plan(all_queries()[name](spark, data_dir))
    )
    assert f"FileScan parquet [{columns}]" in plan


def test_small_batch_lookup_does_not_shuffle_silver(spark, data_dir):
    silver_df = read_table(spark, data_dir, SALES)
    batch_df = spark.range(3).selectExpr(
        "'N1' AS origem", "string(id) AS venda_id_origem"
    )
    key_stats = batch_df.agg(silver.key_stats(F.lit(True))).first()[0]
    with default_settings(spark, NO_BROADCASTS):
        matches_df = silver.possible_matches(silver_df, batch_df, key_stats)
        assert count_shuffles(matches_df) == 0
        assert "LessThanOrEqual(venda_id_origem,2)" in get_physical_plan(matches_df)
        over_limit_df = keyed.prefilter_history(
            silver_df, batch_df, ["origem"], keyed.MAX_BROADCAST_KEYS + 1
        )
        assert "Broadcast" not in get_physical_plan(over_limit_df)


def test_catalog_is_broadcast_only_within_size_limit(
    spark, data_dir, catalog, monkeypatch
):
    raw_df = read_table(spark, data_dir, RAW_RECORDS)
    with default_settings(spark, NO_BROADCASTS):
        assert count_shuffles(check_records(raw_df, prepare_catalog(catalog))) == 0
        monkeypatch.setattr("tillhouse.operators.catalog.MAX_BROADCAST_BYTES", 100)
        assert "Broadcast" not in get_physical_plan(
            check_records(raw_df, prepare_catalog(catalog))
        )
    with pytest.raises(ValueError, match="more than once"):
        prepare_catalog(catalog.union(catalog))


def test_skew_join_splits_hot_key_when_joined_to_its_aggregate(spark):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 > 0, 0, id) AS key"
    )
    with default_settings(spark, NO_BROADCASTS | skew_settings):
        joined_df = keyed.skew_join(
            skewed_df, keyed.count_by(skewed_df, ["key"], "size"), ["key"]
        )
        aggregated_df = joined_df.groupBy("key").agg(
            F.max("id"), F.max("size").alias("size")
        )
        hot_keys_df = aggregated_df.where("size > 1 AND `max(id)` > 0")
        assert [row.size for row in hot_keys_df.collect()] == [80_001]
        assert "skew=true" in get_physical_plan(hot_keys_df)


@pytest.mark.parametrize(
    ("name", "history"),
    [
        ("register_files", "bronze_arquivos"),
        ("dedup_across_files", "silver_vendas"),
        ("reject_recovery", "silver_vendas"),
    ],
)
def test_history_is_scanned_once_and_filtered_before_any_shuffle(
    spark, data_dir, name, history
):
    with default_settings(spark, NO_BROADCASTS):
        plans = "\n".join(get_executed_plans(spark, name, data_dir))
    plan_above_scan, _ = plans.split(f"/{history}.parquet")
    assert (
        re.findall(r"\bExchange |BroadcastHashJoin", plan_above_scan)[-1]
        == "BroadcastHashJoin"
    )


def test_sales_by_branch_scans_two_silver_columns_once(spark, data_dir):
    plans = re.sub(
        r"#\d+L?", "", "\n".join(get_executed_plans(spark, "sales_by_branch", data_dir))
    )
    assert (
        plans.count("/silver_vendas.parquet")
        == plans.count("[filial,valor_total] Batched")
        == 1
    )


def test_reference_prices_avoid_windows_and_row_at_a_time_udfs(spark, data_dir):
    plans = "\n".join(get_executed_plans(spark, "robust_reference_prices", data_dir))
    assert not re.search("Window|BatchEvalPython", plans)
    udf_types = set(re.findall(r"ArrowEvalPython .*, (\d+)$", plans, re.MULTILINE))
    assert udf_types == {str(F.PandasUDFType.SCALAR)}


def test_oversized_upload_is_parsed_in_parallel(spark, data_dir, monkeypatch):
    baseline_df = all_queries()["parse_csv_records"](spark, data_dir)
    monkeypatch.setattr(records, "MAX_WHOLE_FILE_BYTES", 5_000)
    monkeypatch.setattr(records, "_MIN_TASK_BYTES", 5_000)
    repartitioned_df = all_queries()["parse_csv_records"](spark, data_dir)
    assert re.search(
        r"hashpartitioning\(delivery_id#\d+L, linha_origem",
        get_physical_plan(repartitioned_df),
    )
    assert (
        repartitioned_df.exceptAll(baseline_df).isEmpty()
        and repartitioned_df.count() == baseline_df.count()
    )
