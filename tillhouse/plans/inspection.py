"""Read-only reports and audits of a lake."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import null_to_zero, revenue
from tillhouse.operators import archive_audits, audits, gold, records, reports
from tillhouse.schemas import (
    EXACT_SUM,
    GOLD_BRANCHES,
    GOLD_CATEGORIES,
    GOLD_OVERALL,
    GOLD_PRODUCTS,
    LEDGER,
    RECORD_KEY,
    RECOVERIES,
    REJECTS,
    SALES,
    Reason,
    Table,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.store import Part, TableStore

DISCREPANCIES = "record_discrepancies"


def inspect_lake(lake: Lake, destination: TableStore) -> DataFrame:
    """Publish the nine standard reports to `destination` and return a one-row lake summary.

    Revenue is recomputed from Silver rather than read from Gold, which may be stale. The lake's
    tables are also registered as views, so `spark.sql` can query them by name.
    """
    ledger = lake.read(LEDGER)
    sales = lake.read(SALES)
    rejects = lake.read(REJECTS)

    def write_reports(dfs_by_name: dict[str, DataFrame]) -> list[Part]:
        return destination.write_all(
            {Table.like(name, df): df for name, df in dfs_by_name.items()}
        )

    def write_file_reports() -> list[Part]:
        return write_reports(
            {
                "ledger_report": reports.ledger_report(ledger),
                "audit_duplicate_files": audits.duplicate_files(ledger),
                "audit_duplicate_sales": audits.duplicate_sales(sales),
                "rejects_by_reason": reports.rejects_by_reason(rejects),
                "file_lineage": reports.file_lineage(ledger, sales, rejects),
            }
        )

    def write_revenue_reports() -> list[Part]:
        with Scratch(lake.spark) as scratch:
            marts = gold.build_marts(scratch.stage(gold.base_totals(sales)))
            return write_reports(
                {
                    "kpis_overall": marts[GOLD_OVERALL],
                    "sales_by_branch": gold.ranked_in_bands(marts[GOLD_BRANCHES]),
                    "sales_by_category": gold.ranked(marts[GOLD_CATEGORIES]),
                    "sales_by_product": gold.ranked(marts[GOLD_PRODUCTS]),
                }
            )

    file_parts, revenue_parts = run_concurrently(
        lake.spark, write_file_reports, write_revenue_reports
    )
    destination.commit(replace=[*file_parts, *revenue_parts])
    lake.register_views()
    return _summarize_reports(destination)


def _summarize_reports(report_store: TableStore) -> DataFrame:
    """Compute the key metrics from the published reports, so the two are always consistent."""
    row_count = F.count("*")
    duplicate_count = F.when(F.col("motivo") == Reason.REPEATED, F.col("total"))
    overall = report_store.read("kpis_overall")
    metric_dfs = [
        report_store.read("ledger_report").agg(row_count.alias("arquivos")),
        report_store.read("audit_duplicate_files").agg(
            row_count.alias("sha256_duplicados")
        ),
        overall.select("quantidade_vendas"),
        report_store.read("audit_duplicate_sales").agg(
            row_count.alias("vendas_duplicadas")
        ),
        report_store.read("sales_by_branch").agg(row_count.alias("filiais")),
        overall.select("faturamento_total", "ticket_medio"),
        report_store.read("rejects_by_reason").agg(
            F.sum("total").alias("rejeitadas"),
            F.sum(duplicate_count).alias("duplicadas_no_arquivo"),
        ),
    ]
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs
    )
    return combined.agg(
        *(null_to_zero(F.max(name)).alias(name) for name in combined.columns)
    )


def reconcile_counters(lake: Lake) -> DataFrame:
    """Run `audits.reconcile_counters` on a lake, excluding sales recovered from quarantine."""
    loaded_sales = lake.read(SALES).join(
        lake.read(RECOVERIES), list(RECOVERIES.columns), "left_anti"
    )
    return audits.reconcile_counters(
        lake.read(LEDGER), loaded_sales, lake.read(REJECTS)
    )


def reconcile_records(
    lake: Lake, archived: DataFrame, destination: TableStore
) -> DataFrame:
    """Reconcile each completed file's archived records with the lake and return counts per file.

    Records that are altered, duplicated, missing or have no source are published to `destination`
    as `DISCREPANCIES`. A record recovered from quarantine counts only as a sale.
    """
    ledger = lake.read(LEDGER)
    scratch = Scratch(lake.spark)
    keep_cols = ["file_id", "origem"]
    files, sizes = scratch.stage_measured(
        archive_audits.reread_files(ledger, archived),
        all=null_to_zero(F.sum(F.length("content"))),
        oversized=records.oversized_bytes(),
    )
    repartitioned = files.repartition(
        records.parsing_tasks(lake.spark, sizes["all"]), "file_id"
    )
    parsed = records.parse_any_files(repartitioned, keep_cols, sizes["oversized"])
    rejects = lake.read(REJECTS).join(lake.read(RECOVERIES), RECORD_KEY, "left_anti")
    findings = archive_audits.record_findings(
        parsed, files, lake.read(SALES), rejects, scratch
    )
    is_reconciled = F.col("finding").isin("confirmed", "deduplicated")
    destination.publish(DISCREPANCIES, findings.where(~is_reconciled))
    return archive_audits.findings_per_file(ledger, files, findings)


def table_sizes(lake: Lake) -> DataFrame:
    """Return revenue and row, source file and own data file counts for ledger, Silver and rejects."""

    def compute_table_stats(table: Table) -> DataFrame:
        total_revenue = (
            revenue("valor_total", EXACT_SUM) if table is SALES else F.lit(None)
        )
        return lake.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("stored_rows"),
            F.count_distinct("file_id").alias("source_files"),
            total_revenue.cast(EXACT_SUM).alias("faturamento"),
            F.lit(len(lake.data_files(table))).cast("bigint").alias("data_files"),
        )

    return reduce(DataFrame.union, map(compute_table_stats, (LEDGER, SALES, REJECTS)))
