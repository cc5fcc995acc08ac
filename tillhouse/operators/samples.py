"""Deterministic synthetic sales files for testing loads at any volume.

Each file is specified by a row `(origem, batch_date, sequence, records)`. Values are derived by
hashing the spec, the seed and the record number, so the output is independent of partitioning.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import format_compact_date, utc_date
from tillhouse.functions.objects import sales_file_name
from tillhouse.functions.text import strip
from tillhouse.operators.ledger import is_completed
from tillhouse.operators.records import FIRST_RECORD_NUMBER
from tillhouse.schemas import PRICE

MAX_QUANTITY = 5
PRICE_SPREAD_BASIS_POINTS = 1000
# Files with more records than this are generated by multiple tasks.
RECORDS_PER_TASK = 100_000
# (field, SQL expression) pairs that invalidate a file's last records, one per validation rule.
FAULTS = (
    ("venda_id_origem", "''"),
    ("data_venda", "array_join(reverse(split(data_venda, '-')), '/')"),
    ("quantidade", "'0'"),
    ("valor_unitario", "'0.00'"),
    ("produto", "'Produto fora do catálogo'"),
)


def file_specs_from_ledger(ledger: DataFrame) -> DataFrame:
    """Build one file spec per origin and day, using the actual record counts from the ledger."""
    return (
        ledger.where(is_completed() & (F.col("linhas_total") > 0))
        .groupBy("origem", utc_date("received_at").alias("batch_date"))
        .agg(F.lit(1).alias("sequence"), F.sum("linhas_total").alias("records"))
    )


def generate_sales(
    file_specs: DataFrame, catalog: DataFrame, seed: int = 0
) -> DataFrame:
    """Generate valid raw records: a catalog product, 1 to 5 units, within 10% of the base price.

    Products with untrimmed names or out-of-range prices are excluded: their sales can't be stored.
    """
    base_price = F.col("valor_base")
    is_trimmed = (strip("produto") == F.col("produto")) & (
        strip("categoria") == F.col("categoria")
    )
    catalog = catalog.where(
        is_trimmed & (base_price > 0) & (base_price * 2).try_cast(PRICE).isNotNull()
    )
    products = catalog.withColumn(
        "choice", F.row_number().over(Window.orderBy("produto")) - 1
    )
    product_count = catalog.agg(F.nullif(F.count("*"), F.lit(0))).scalar()

    def random_int(salt: str, bound: Column | int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed), "file_name", "number", F.lit(salt)), bound
        )

    sequence = _zero_pad(F.col("sequence"))
    batch_date = F.col("batch_date")
    chunk_start = F.explode(F.sequence(F.lit(1), "records", F.lit(RECORDS_PER_TASK)))
    chunk_end = F.least(F.col("start") + RECORDS_PER_TASK - 1, "records")
    numbered = (
        file_specs.where("records > 0")
        .withColumns(
            {
                "file_name": sales_file_name("origem", batch_date, sequence),
                "start": chunk_start,
            }
        )
        .repartition(
            file_specs.sparkSession.sparkContext.defaultParallelism,
            "file_name",
            "start",
        )
        .withColumn("number", F.explode(F.sequence("start", chunk_end)))
        .withColumn("choice", random_int("product", product_count))
    )
    spread = PRICE_SPREAD_BASIS_POINTS
    basis_points = (10_000 - spread + random_int("price", 2 * spread + 1)).cast("int")
    price = F.bround(F.col("valor_base") * basis_points / 10_000, 2).try_cast(PRICE)
    record_number = _zero_pad(F.col("number"))
    sale_id = F.concat_ws(
        "-", "origem", format_compact_date(batch_date), sequence, record_number
    )
    return numbered.join(products, "choice").select(
        "file_name",
        "origem",
        "records",
        (F.col("number") + FIRST_RECORD_NUMBER - 1).cast("int").alias("linha_origem"),
        sale_id.alias("venda_id_origem"),
        batch_date.cast("string").alias("data_venda"),
        F.col("origem").alias("filial"),
        "produto",
        "categoria",
        (random_int("quantity", MAX_QUANTITY) + 1).cast("string").alias("quantidade"),
        price.cast("string").alias("valor_unitario"),
    )


def _zero_pad(number: Column) -> Column:
    text = number.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(3)), "0")


def _record_offset() -> Column:
    return F.col("linha_origem") - FIRST_RECORD_NUMBER


def with_invalid_records(records: DataFrame) -> DataFrame:
    """Corrupt the last five records of every file so that each fails a different rule."""
    fault_index = _record_offset() - F.col("records") + len(FAULTS)
    corrupted_columns = {
        field: F.when(fault_index == index, F.expr(sql_expr)).otherwise(F.col(field))
        for index, (field, sql_expr) in enumerate(FAULTS)
    }
    return records.withColumns(corrupted_columns)


def with_repeated_records(records: DataFrame, copies: int = 2) -> DataFrame:
    """Replace each file's last records with duplicates of its first, up to half of the file."""
    line = F.col("linha_origem")
    record_count = F.col("records").cast("int")
    copy_count = F.least(F.lit(copies), F.floor(record_count / 2).cast("int"))
    duplicated = F.array(line, line + record_count - copy_count)
    single = F.array(line)
    lines = F.when(_record_offset() < copy_count, duplicated).when(
        _record_offset() < record_count - copy_count, single
    )
    return records.withColumn("linha_origem", F.explode(lines))


SCENARIOS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "valid": lambda records: records,
    "invalid": with_invalid_records,
    "repeated": with_repeated_records,
}
