"""Raw record validation: field and catalog rules, Silver constraints and in-file duplicates."""

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import fields, money
from tillhouse.functions.text import strip
from tillhouse.operators.keyed import skew_join, count_by
from tillhouse.operators.records import raw_payload
from tillhouse.schemas import RECORD_KEY, SALE_FIELDS, SALE_KEY, Reason
from tillhouse.session import task_count
from tillhouse.sources.scratch import Scratch

# Row-level validation rules, in order of reporting priority.
RULES = (Reason.SALE_ID, Reason.DATE, Reason.QUANTITY, Reason.PRICE, Reason.PRODUCT)
# Files with more records than this are split across tasks.
MAX_WHOLE_FILE_RECORDS = 100_000
_MIN_TASK_RECORDS = 5_000
_MAX_TASK_RECORDS = 2_000_000


def clean_fields(records: DataFrame) -> DataFrame:
    """Trim the seven sale fields and replace nulls with empty strings, keeping case and accents."""
    return records.withColumns(_stripped_fields())


def records_with_sale_id(records: DataFrame) -> DataFrame:
    """Trim the sale id and return the raw records where it is non-empty, valid or not."""
    cleaned = records.withColumn("venda_id_origem", strip("venda_id_origem"))
    return cleaned.where(F.col("venda_id_origem") != "")


def flag_failed_rules(records: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Clean the records and add a boolean failure flag per rule, named after its reason code.

    `data_venda` is parsed as a date. The catalog must have one row per product and is broadcast
    only if small enough; see `catalog.prepare_catalog`. Without a catalog, every product passes.
    """
    if catalog is None:
        enriched = clean_fields(records).withColumn("listed", F.lit(True))
    else:
        product_lookup = catalog.select(
            "produto", "categoria", F.lit(True).alias("listed")
        )
        enriched = clean_fields(records).join(
            product_lookup, ["produto", "categoria"], "left"
        )
    return reduce(DataFrame.withColumns, _rule_steps(), enriched).drop("listed")


def first_failed_rule() -> Column:
    """Return the first reason code flagged by `flag_failed_rules`, or null for a valid record."""
    return F.coalesce(*(F.when(F.col(rule), rule) for rule in RULES))


def check_records(records: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Apply row-level validation, without a shuffle.

    Fields are cleaned and cast to their types. Invalid records get `motivo` and `detalhe`, valid
    ones that violate a Silver constraint get `violation`, and all records get `payload_raw`.
    """
    flagged = flag_failed_rules(records.withColumns(_raw_value_columns()), catalog)
    validated = reduce(DataFrame.withColumns, _validation_result_steps(), flagged)
    return validated.drop(*RULES, "raw_date", "raw_quantity", "raw_price", "digits")


# Cache these expressions: they are slow to build and streaming needs them for every micro-batch.
@cache
def _raw_value_columns() -> dict[str, Column]:
    return {
        "payload_raw": raw_payload(),
        "raw_date": F.col("data_venda"),
        "raw_quantity": F.col("quantidade"),
        "raw_price": F.col("valor_unitario"),
    }


@cache
def _stripped_fields() -> dict[str, Column]:
    return {field: strip(field) for field in SALE_FIELDS}


@cache
def _rule_steps() -> list[dict[str, Column]]:
    return [
        {"data_venda": fields.parse_date(F.col("data_venda"))},
        {
            Reason.SALE_ID: F.col("venda_id_origem") == "",
            Reason.DATE: F.isnull("data_venda"),
            Reason.QUANTITY: ~fields.is_quantity(F.col("quantidade")),
            Reason.PRICE: ~fields.is_price(F.col("valor_unitario")),
            Reason.PRODUCT: F.isnull("listed"),
        },
    ]


@cache
def _validation_result_steps() -> list[dict[str, Column]]:
    reason, digits = F.col("motivo"), F.col("digits")
    quantity = F.col("quantidade")
    price = F.col("valor_unitario")
    total = F.col("valor_total")
    detail = (
        F.when(reason == Reason.DATE, F.col("raw_date"))
        .when(reason == Reason.QUANTITY, F.col("raw_quantity"))
        .when(reason == Reason.PRICE, F.col("raw_price"))
        .when(reason == Reason.PRODUCT, F.concat_ws("/", "produto", "categoria"))
    )
    violation = (
        F.when(quantity.isNull(), "quantity_overflow")
        .when(price.isNull(), "price_overflow")
        .when(total.isNull(), "total_overflow")
        .when(price == 0, "price_zero")
        .when(total != quantity * price, "total_mismatch")
    )
    return [
        {"motivo": first_failed_rule()},
        {
            "detalhe": detail,
            "quantidade": F.when(reason.isNull(), fields.parse_quantity(quantity)),
            "digits": F.when(reason.isNull(), money.price_digits(price)),
        },
        {
            "valor_unitario": money.unit_price(digits),
            "valor_total": money.line_total(quantity, digits),
        },
        {"violation": F.when(reason.isNull(), violation)},
    ]


def classify(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Apply row-level and file-level validation to raw records, grouped by `file_id`.

    Runs `check_records`, then rejects valid records that duplicate an earlier sale in the file.
    Adds `file_records` (the file's record count) and `blocked` (whether it has any violation).

    File sizes are checked first. Small files are each validated in one task, after one shuffle;
    oversized files are distributed across the cluster.
    """
    file_sizes = count_by(records, ["file_id"], "size")
    total_records, max_file_records = (
        value or 0 for value in file_sizes.agg(F.sum("size"), F.max("size")).first()
    )
    num_partitions = task_count(
        records.sparkSession, total_records, _MIN_TASK_RECORDS, _MAX_TASK_RECORDS
    )
    if max_file_records <= MAX_WHOLE_FILE_RECORDS:
        return classify_whole_files(
            records.repartition(num_partitions, "file_id"), catalog, ["file_id"]
        )

    scratch = Scratch(records.sparkSession)
    large_file_ids = scratch.stage(
        file_sizes.where(F.col("size") > MAX_WHOLE_FILE_RECORDS).drop("size")
    )
    small_file_records = records.join(
        large_file_ids, "file_id", "left_anti"
    ).repartition(num_partitions, "file_id")
    large_file_records = records.join(
        large_file_ids, "file_id", "left_semi"
    ).repartition(num_partitions, *RECORD_KEY)
    return classify_whole_files(small_file_records, catalog, ["file_id"]).unionByName(
        classify_large_files(large_file_records, catalog, scratch)
    )


def classify_whole_files(
    records: DataFrame, catalog: DataFrame, file_key: Sequence[str]
) -> DataFrame:
    """Classify files of bounded size. No shuffle is needed if already partitioned by `file_key`."""
    sale_window = Window.partitionBy(*file_key, *SALE_KEY)
    file_window = Window.partitionBy(*file_key)
    validated = check_records(records, catalog)
    flagged = _reject_duplicates(
        validated.withColumn("first_line", _first_valid_line().over(sale_window))
    )
    return flagged.withColumns(
        {name: agg.over(file_window) for name, agg in _file_aggregates().items()}
    )


def classify_large_files(
    records: DataFrame, catalog: DataFrame, scratch: Scratch
) -> DataFrame:
    """Classify files of any size by aggregating per sale and per file, then joining back."""
    dedup_key = ["file_id", *SALE_KEY]
    validated = scratch.stage(check_records(records, catalog))
    duplicate_keys = scratch.stage(
        validated.groupBy(*dedup_key)
        .agg(_first_valid_line().alias("first_line"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    flagged = _reject_duplicates(
        skew_join(validated, duplicate_keys, dedup_key, "left")
    )
    file_aggs = (agg.alias(name) for name, agg in _file_aggregates().items())
    return skew_join(
        flagged, scratch.stage(flagged.groupBy("file_id").agg(*file_aggs)), ["file_id"]
    )


def _first_valid_line() -> Column:
    return F.min(F.when(F.isnull("motivo"), F.col("linha_origem")))


def _file_aggregates() -> dict[str, Column]:
    return {"file_records": F.count("*"), "blocked": F.max(F.isnotnull("violation"))}


def _reject_duplicates(validated: DataFrame) -> DataFrame:
    is_valid = F.isnull("motivo")
    is_duplicate = is_valid & F.coalesce(
        F.col("linha_origem") > F.col("first_line"), F.lit(False)
    )
    result_columns = {
        "motivo": F.when(is_duplicate, Reason.REPEATED).otherwise(F.col("motivo")),
        "detalhe": F.when(is_duplicate, F.col("venda_id_origem")).otherwise(
            F.col("detalhe")
        ),
        "violation": F.when(~is_duplicate, F.col("violation")),
        "payload_raw": F.when(is_duplicate | ~is_valid, F.col("payload_raw")),
    }
    return validated.withColumns(result_columns).drop("first_line")


def accepted_sales(classified: DataFrame) -> DataFrame:
    """Return valid records as typed sales, excluding blocked files."""
    sales = classified.where(F.isnull("motivo") & ~F.col("blocked"))
    return sales.drop(
        "motivo", "detalhe", "payload_raw", "violation", "blocked", "file_records"
    )


def rejected(classified: DataFrame) -> DataFrame:
    """Return invalid and duplicate records as quarantine rows, excluding blocked files."""
    rejects = classified.where(F.isnotnull("motivo") & ~F.col("blocked"))
    return rejects.select("file_id", "linha_origem", "payload_raw", "motivo", "detalhe")


def file_counters(classified: DataFrame) -> DataFrame:
    """Return each file's total, valid and rejected record counts, and whether it is blocked."""
    return classified.groupBy("file_id").agg(
        F.count("*").alias("linhas_total"),
        F.count_if(F.isnull("motivo")).alias("linhas_validas"),
        F.count("motivo").alias("linhas_rejeitadas"),
        F.max("blocked").alias("blocked"),
    )
