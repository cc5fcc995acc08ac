"""Detect completed files that are anomalous relative to their origin's baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import null_to_zero, safe_divide, revenue, signed_log
from tillhouse.operators.keyed import skew_join, count_by
from tillhouse.operators.ledger import is_completed
from tillhouse.sources.scratch import Scratch

# Weight of the global prior in each origin's baseline, as an equivalent number of files.
PRIOR_FILES = 4
# Minimum spread per feature, so minor deviations aren't flagged for low-variance origins.
_MIN_SPREAD = {"size": 0.25, "reject_rate": 0.05, "revenue": 0.25, "product_mix": 0.15}
# A low reject rate or a typical mix is never anomalous; size and revenue are two-sided.
_ONE_SIDED_FEATURES = ("reject_rate", "product_mix")
_NORMAL_IQR = 1.349


def unusual_files(
    ledger: DataFrame, sales: DataFrame, rejects: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Score every completed file on size, reject rate, revenue and product mix.

    Scores are robust z-scores based on the origin's median and IQR, so outliers can't inflate the
    spread. A file is `unusual` if any absolute score exceeds the threshold, and `main_aspect` then
    names the feature with the largest. The origin's quartiles are blended with the global ones
    using `own_weight`, which increases smoothly with the origin's file count.
    """
    file_features = Scratch(ledger.sparkSession).stage(
        _compute_file_features(ledger, sales, rejects)
    )
    quartiles = F.struct(*(_quartiles(name) for name in _MIN_SPREAD))
    origin_weight = F.count("*") / (F.count("*") + PRIOR_FILES)
    baselines = (
        file_features.groupBy("origem")
        .agg(quartiles.alias("own"), origin_weight.alias("own_weight"))
        .withColumn("overall", file_features.agg(quartiles).scalar())
        .select(
            "origem",
            "own_weight",
            F.struct(*map(_blend_quartiles, _MIN_SPREAD)).alias("norm"),
        )
    )

    score_columns = {f"{name}_score": _robust_z_score(name) for name in _MIN_SPREAD}
    abs_scores = (
        F.struct(F.abs(f"{name}_score").alias("score"), F.lit(name).alias("aspect"))
        for name in _MIN_SPREAD
    )
    top_feature = F.greatest(*abs_scores)
    is_anomalous = top_feature["score"] > threshold
    anomaly_columns = {
        "score": top_feature["score"],
        "unusual": is_anomalous,
        "main_aspect": F.when(is_anomalous, top_feature["aspect"]),
    }
    return (
        skew_join(file_features, baselines, ["origem"])
        .withColumns(score_columns)
        .withColumns(anomaly_columns)
        .select(
            *file_features.drop("aspects").columns,
            "own_weight",
            *score_columns,
            *anomaly_columns,
        )
    )


def _quartiles(aspect: str) -> Column:
    return F.percentile_approx(F.col("aspects")[aspect], [0.25, 0.5, 0.75]).alias(
        aspect
    )


def _blend_quartiles(aspect: str) -> Column:
    global_quartiles = F.col("overall")[aspect]
    origin_quartiles = F.coalesce(F.col("own")[aspect], global_quartiles)
    return F.zip_with(
        origin_quartiles,
        global_quartiles,
        lambda a, b: b + (a - b) * F.col("own_weight"),
    ).alias(aspect)


def _robust_z_score(aspect: str) -> Column:
    q1, median, q3 = (F.col("norm")[aspect][index] for index in range(3))
    spread = F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SPREAD[aspect]))
    if aspect == "reject_rate":
        # On the arcsine scale, a rate over n records has a standard error of 1 / (2 sqrt n).
        spread = F.greatest(spread, F.try_divide(F.lit(0.5), F.sqrt("records")))
    score = null_to_zero((F.col("aspects")[aspect] - median) / spread)
    return F.greatest(score, F.lit(0.0)) if aspect in _ONE_SIDED_FEATURES else score


def _compute_file_features(
    ledger: DataFrame, sales: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Compute per-file metrics, plus an `aspects` struct of them transformed to reduce skewness.

    Most valid sales in a resent file are deduplicated against earlier files. To avoid overstating
    its reject rate or understating its revenue, both are based on the ledger's total record count.
    """
    reject_count = null_to_zero("rejects")
    record_count = F.greatest("linhas_total", null_to_zero("sales") + reject_count)
    estimated_revenue = safe_divide(F.col("faturamento"), F.col("sales")) * (
        record_count - reject_count
    )
    features = F.struct(
        F.log1p("size_bytes").alias("size"),
        F.asin(F.sqrt("reject_rate")).alias("reject_rate"),
        signed_log(estimated_revenue).alias("revenue"),
        F.cbrt("surprise").alias("product_mix"),
    )
    return (
        ledger.where(is_completed())
        .join(_sales_per_file(sales), "file_id", "left")
        .join(count_by(rejects, ["file_id"], "rejects"), "file_id", "left")
        .withColumns(
            {
                "records": record_count,
                "reject_rate": safe_divide(reject_count, record_count),
            }
        )
        .select(
            "file_id",
            "origem",
            "original_name",
            "size_bytes",
            "records",
            "reject_rate",
            null_to_zero("faturamento").alias("faturamento"),
            features.alias("aspects"),
        )
    )


def _sales_per_file(sales: DataFrame) -> DataFrame:
    """Compute each file's sale count, revenue and category mix divergence (`surprise`).

    The divergence is the G statistic against the origin's mix, divided by the origin's number of
    categories. Unlike a plain distance between mixes, it isn't inflated for small files.
    """
    category_totals = sales.groupBy("file_id", "origem", "categoria").agg(
        F.count("*").alias("sales"), F.sum("valor_total").alias("amount")
    )
    origin_window = Window.partitionBy("origem")
    count = F.col("sales")
    expected_shares = count_by(sales, ["origem", "categoria"], "sales").select(
        "origem",
        "categoria",
        (count / F.sum(count).over(origin_window)).alias("usual_share"),
        F.count("*").over(origin_window).alias("categories"),
    )
    total = F.sum(count)
    g_statistic = 2 * (
        F.sum(count * F.log(count / F.col("usual_share"))) - total * F.log(total)
    )
    return (
        skew_join(category_totals, expected_shares, ["origem", "categoria"])
        .groupBy("file_id")
        .agg(
            total.alias("sales"),
            revenue("amount").alias("faturamento"),
            F.round(g_statistic / F.max("categories"), 9).alias("surprise"),
        )
    )
