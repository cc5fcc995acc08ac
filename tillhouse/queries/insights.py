"""Catalog analysis, forecasts and other models."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.categories import propose_categories
from tillhouse.models.forecast import forecast_revenue
from tillhouse.models.prices import typical_prices
from tillhouse.models.reject_rate import RejectRateModel, actual_rate
from tillhouse.models.segments import segment_origins
from tillhouse.models.unusual_files import unusual_files
from tillhouse.operators import catalog
from tillhouse.schemas import CATALOG, LEDGER, RAW_RECORDS, REJECTS, SALES
from tillhouse.sources.dataset import read_table, read_tables


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored sale with its product's current catalog category and base price."""
    sales, products = read_tables(spark, data_dir, SALES, CATALOG)
    enriched_sales = catalog.join_catalog(sales, products)
    return enriched_sales.select(
        "venda_sk", "produto", "listed_categoria", "valor_base"
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products never sold, sold but not in the catalog, or stored under another category."""
    return catalog.coverage(*read_tables(spark, data_dir, CATALOG, SALES))


def price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sales whose price deviates more than 10% from the catalog base price."""
    return catalog.price_deviations(*read_tables(spark, data_dir, SALES, CATALOG))


def suggest_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalog match for each unknown, probably misspelled product name."""
    return catalog.suggest_matches(*read_tables(spark, data_dir, RAW_RECORDS, CATALOG))


def infer_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each unknown product with a model trained on catalog names."""
    return propose_categories(*read_tables(spark, data_dir, RAW_RECORDS, CATALOG))


def robust_reference_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's mean price excluding outliers, for reviewing its base price."""
    return typical_prices(read_table(spark, data_dir, SALES))


def forecast_branch_revenue(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 1, 1),
    last: date = date(2025, 5, 31),
) -> DataFrame:
    """Forecast each branch's daily revenue for the two weeks after the training period."""
    return forecast_revenue(read_table(spark, data_dir, SALES), first, last)


def segment_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster origins into five segments by the category mix of their sales."""
    return segment_origins(read_table(spark, data_dir, SALES))


def predict_reject_rate(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 5, 1, tzinfo=UTC),
) -> DataFrame:
    """Train on files received before the cutoff and predict reject rates for the rest."""
    ledger = read_table(spark, data_dir, LEDGER)
    is_training = F.col("received_at") < cutoff
    predictions = RejectRateModel.fit(ledger.where(is_training)).predict(
        ledger.where(~is_training)
    )
    return predictions.select(
        "file_id", actual_rate().alias("actual_rate"), "predicted_rate"
    )


def detect_unusual_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each completed file against its origin's baseline size, rejects, revenue and mix."""
    return unusual_files(*read_tables(spark, data_dir, LEDGER, SALES, REJECTS))
