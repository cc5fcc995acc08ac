"""Data quality metrics for each branch's records, including recovery of rejected sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, utc_date
from tillhouse.functions.money import null_to_zero, safe_divide
from tillhouse.functions.text import strip
from tillhouse.operators.keyed import count_by, most_frequent, prefilter_history
from tillhouse.operators.ledger import is_completed
from tillhouse.operators.validation import RULES, first_failed_rule, flag_failed_rules
from tillhouse.schemas import SALE_KEY, Reason
from tillhouse.sources.scratch import Scratch


def rule_failure_profile(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count failing records per origin and rule, whether or not the rule is the reported reason.

    `masked` records are quarantined under another reason; `only_failure` records fail no other rule
    and would load after a fix. Records are pre-aggregated by combination of failed rules, giving at
    most 32 rows per origin.
    """
    combinations = count_by(
        flag_failed_rules(records, catalog), ["origem", *RULES], "size"
    )
    annotated = combinations.withColumns(
        {
            "reported": first_failed_rule(),
            "broken_rules": sum(F.col(rule).cast("int") for rule in RULES),
        }
    )
    per_rule = annotated.unpivot(
        ["origem", "size", "reported", "broken_rules"], list(RULES), "motivo", "broken"
    )
    rule_failed = F.col("broken")
    conditions = {
        "records": F.lit(True),
        "failing": rule_failed,
        "masked": rule_failed & (F.col("reported") != F.col("motivo")),
        "only_failure": rule_failed & (F.col("broken_rules") == 1),
    }
    counts = (
        null_to_zero(F.sum(F.when(cond, F.col("size")))).alias(name)
        for name, cond in conditions.items()
    )
    return per_rule.groupBy("origem", "motivo").agg(*counts)


def origin_scorecard(ledger: DataFrame, rejects: DataFrame) -> DataFrame:
    """Summarize files, completed loads, reject rate and top reason by origin and month received."""
    group_cols = ["origem", "month_start"]
    files = ledger.withColumn("month_start", month_start(utc_date("received_at")))
    load_stats = files.groupBy(*group_cols).agg(
        F.count("*").alias("files"),
        F.count_if(is_completed()).alias("completed"),
        null_to_zero(F.sum(F.when(is_completed(), F.col("linhas_total")))).alias(
            "records"
        ),
        null_to_zero(F.sum(F.when(is_completed(), F.col("linhas_rejeitadas")))).alias(
            "rejected"
        ),
    )
    top_reasons = (
        count_by(rejects, ["file_id", "motivo"], "size")
        .join(files, "file_id")
        .groupBy(*group_cols, "motivo")
        .agg(F.sum("size").alias("size"))
        .groupBy(*group_cols)
        .agg(most_frequent("motivo", "size").alias("top_motivo"))
    )
    scorecard = load_stats.withColumn(
        "reject_rate", safe_divide(F.col("rejected"), F.col("records"))
    )
    return scorecard.join(top_reasons, group_cols, "left")


def reject_recovery(
    rejects: DataFrame, ledger: DataFrame, sales: DataFrame
) -> DataFrame:
    """Count the rejected sales that still reached Silver from any file, per origin and reason."""
    sale_id = strip(F.substring_index("payload_raw", ",", 1))
    rejected_sales, metrics = Scratch(rejects.sparkSession).stage_measured(
        rejects.where((F.col("motivo") != Reason.REPEATED) & (sale_id != ""))
        .select("file_id", "motivo", sale_id.alias("venda_id_origem"))
        .join(ledger, "file_id")
        .select(*SALE_KEY, "motivo")
        .distinct(),
        rows=F.count("*"),
    )
    sales = prefilter_history(sales, rejected_sales, SALE_KEY, metrics["rows"])
    silver_keys = sales.select(*SALE_KEY).distinct().withColumn("stored", F.lit(True))
    return (
        rejected_sales.join(silver_keys, SALE_KEY, "left")
        .groupBy("origem", "motivo")
        .agg(
            F.count("*").alias("rejected_sales"),
            F.count("stored").alias("recovered"),
            F.count_if(F.isnull("stored")).alias("missing"),
        )
    )
