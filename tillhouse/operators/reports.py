"""Operational reports on received files, stored rows and their lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import null_to_zero, revenue
from tillhouse.functions.objects import file_name
from tillhouse.operators.gold import aggregate_sales, ranked
from tillhouse.operators.keyed import skew_join, count_by
from tillhouse.operators.ledger import is_completed
from tillhouse.schemas import COUNTERS, RECORD_KEY, REVENUE, SALE_KEY, Outcome


def wide_counters() -> list[Column]:
    """Cast the ledger counters to bigint to match the other counts in reports."""
    return [F.col(name).cast("bigint") for name in COUNTERS]


def ledger_report(ledger: DataFrame) -> DataFrame:
    """List received files, newest first, with a short hash, status and counters."""
    return ledger.select(
        "file_id",
        "origem",
        "original_name",
        F.substring("sha256", 1, 12).alias("sha256_ini"),
        "status",
        *wide_counters(),
        "received_at",
    ).orderBy(F.desc("received_at"))


def delivery_summaries(outcomes: DataFrame) -> DataFrame:
    """List loaded and duplicate deliveries, with the overall measures right after each one."""
    return outcomes.where(
        F.col("status").isin(Outcome.LOADED, Outcome.DUPLICATE)
    ).select(
        "delivery_id",
        "object_key",
        "sha256",
        (F.col("status") == Outcome.DUPLICATE).alias("duplicado"),
        "validas",
        "rejeitadas",
        F.col("faturamento_total").try_cast(REVENUE),
        "quantidade_vendas",
        "ticket_medio",
    )


def lookup_files(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the counters of the ledger rows that match the file name of any `object_key`."""
    file_names = objects.select(
        file_name("object_key").alias("original_name")
    ).distinct()
    matched = skew_join(ledger, file_names, ["original_name"], "left_semi")
    return matched.select("file_id", "original_name", *wide_counters())


def silver_counts(sales: DataFrame) -> DataFrame:
    """Count Silver sales per branch, sorted by name, with a grand total row (null branch) first."""
    per_branch = count_by(sales, ["filial"], "total")
    grand_total = per_branch.agg(null_to_zero(F.sum("total")).alias("total"))
    return per_branch.unionByName(grand_total, allowMissingColumns=True).orderBy(
        "filial"
    )


def rejects_by_reason(rejects: DataFrame) -> DataFrame:
    """Count quarantined records per reason, most frequent first."""
    return ranked(count_by(rejects, ["motivo"], "total"), "total", "total_rank")


def with_stored_rows(
    files: DataFrame, sales: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Add each file's `silver_rows` and `reject_rows` counts.

    Both tables are aggregated before the join to avoid a sales-by-rejects fan-out per file.
    """
    for name, rows in {"silver_rows": sales, "reject_rows": rejects}.items():
        files = files.join(count_by(rows, ["file_id"], name), "file_id", "left")
    return files.fillna(0, ["silver_rows", "reject_rows"])


def file_lineage(ledger: DataFrame, sales: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return the actual Silver and reject row counts of every ledger file, sorted by origin."""
    return (
        with_stored_rows(
            ledger.select("file_id", "origem", "original_name"), sales, rejects
        )
        .withColumnsRenamed({"silver_rows": "validas", "reject_rows": "rejeitadas"})
        .orderBy("origem", "file_id")
    )


def sale_lineage(sales: DataFrame, ledger: DataFrame) -> DataFrame:
    """Trace every stored sale to its source record, file, archive URI and load run."""
    lineage_cols = ["original_name", "sha256", "bronze_uri", "flow_run_id"]
    joined = sales.join(ledger.select("file_id", *lineage_cols), "file_id", "left")
    return joined.select("venda_sk", *SALE_KEY, *RECORD_KEY, *lineage_cols)


def stored_per_file(
    ledger: DataFrame, sales: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Return the ledger with each file's stored `silver_rows`, `reject_rows` and `faturamento`."""
    file_totals = aggregate_sales(sales, ["file_id"]).withColumnRenamed(
        "quantidade_vendas", "silver_rows"
    )
    zero_filled_cols = {
        name: null_to_zero(name)
        for name in ("silver_rows", "reject_rows", "faturamento")
    }
    return (
        ledger.join(file_totals.drop("ticket_medio"), "file_id", "left")
        .join(count_by(rejects, ["file_id"], "reject_rows"), "file_id", "left")
        .withColumns(zero_filled_cols)
    )


def stored_per_origin(
    ledger: DataFrame, sales: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Summarize files, completed files, sales, rejects and revenue per ledger origin."""
    return (
        stored_per_file(ledger, sales, rejects)
        .groupBy("origem")
        .agg(
            F.count("*").alias("arquivos"),
            F.count_if(is_completed()).alias("concluidos"),
            F.sum("silver_rows").alias("vendas"),
            F.sum("reject_rows").alias("rejeitadas"),
            revenue("faturamento").alias("faturamento"),
        )
    )
