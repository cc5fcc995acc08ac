"""Predict the fraction of records that will be rejected in a newly received file."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.keyed import skew_join
from tillhouse.operators.ledger import is_completed


def actual_rate() -> Column:
    """Return a ledger row's reject rate, or null unless it is completed with valid counters."""
    total = F.col("linhas_total")
    rejected = F.col("linhas_rejeitadas")
    return F.when(
        is_completed() & (total > 0) & rejected.between(0, total), rejected / total
    )


@dataclass(frozen=True)
class RejectRateModel:
    """Per-origin reject rates, shrunk towards the overall rate more strongly for small samples.

    Uses Bühlmann-Straub credibility: each origin's weight is estimated by comparing the variance
    between origins with the variance between files within an origin.
    """

    origin_rates: DataFrame
    overall_rate: float

    @classmethod
    def fit(cls, ledger: DataFrame) -> "RejectRateModel":
        origin_stats = (
            ledger.withColumn("rate", actual_rate())
            .where(F.isnotnull("rate"))
            .groupBy("origem")
            .agg(
                F.count("*").alias("files"),
                F.sum("linhas_total").cast("double").alias("records"),
                F.sum("linhas_rejeitadas").cast("double").alias("rejected"),
                F.sum(F.col("linhas_rejeitadas") * F.col("rate")).alias("file_squares"),
            )
        )
        records = F.col("records")
        rejected = F.col("rejected")
        origin_sum_squares = F.sum(rejected * rejected / records)
        pooled_rate = F.sum(rejected) / F.sum(records)
        within_expr = F.try_divide(
            F.sum("file_squares") - origin_sum_squares, F.sum("files") - F.count("*")
        )
        between_expr = F.try_divide(
            origin_sum_squares
            - pooled_rate * F.sum(rejected)
            - (F.count("*") - 1) * within_expr,
            F.sum(records) - F.sum(records * records) / F.sum(records),
        )
        overall_rate, within_var, between_var = (
            v or 0.0
            for v in origin_stats.agg(pooled_rate, within_expr, between_expr).first()
        )

        credibility = (
            records / (records + max(within_var, 0.0) / between_var)
            if between_var > 0
            else F.lit(0.0)
        )
        predicted_rate = (
            credibility * rejected / records + (1 - credibility) * overall_rate
        )
        return cls(
            origin_stats.select("origem", predicted_rate.alias("predicted_rate")),
            overall_rate,
        )

    def predict(self, files: DataFrame) -> DataFrame:
        """Add `predicted_rate` to rows with an `origem`. Unseen origins get the overall rate."""
        predicted_rate = F.least(
            F.coalesce("predicted_rate", F.lit(self.overall_rate)), F.lit(1.0)
        )
        files_with_rates = skew_join(files, self.origin_rates, ["origem"], "left")
        return files_with_rates.withColumn("predicted_rate", predicted_rate)
