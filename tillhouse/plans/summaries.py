"""Persisted sketches and Bloom filters of sale keys, so later loads can avoid scanning Silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import strip
from tillhouse.operators import sketches
from tillhouse.operators.validation import records_with_sale_id
from tillhouse.schemas import SALE_KEY, Table
from tillhouse.session import default_settings
from tillhouse.sources.store import TableStore

SALE_ID_SKETCHES = Table(
    "sale_id_sketches",
    {"origem": "string", "stored": "boolean", "rows": "bigint", "sketch": "binary"},
)
BLOOM_FILTER = "sale_key_filter"
_FILTER_BLOCKS = "sale_key_filter_blocks"
# By default Spark falls back to sort-based aggregation at 128 sketches per task. 4096 take 64 MB.
_SKETCH_AGG_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def add_sale_id_sketches(
    store: TableStore, sales: DataFrame, records: DataFrame
) -> None:
    """Append sketches of stored sales and pending raw records. Sketches accumulate across calls."""
    stored = sales.select(*SALE_KEY, F.lit(True).alias("stored"))
    pending = records.select(
        "origem", F.nullif(strip("venda_id_origem"), F.lit("")), F.lit(False)
    )
    sketch_df = sketches.sale_id_sketches(stored.union(pending), ["origem", "stored"])
    with default_settings(store.spark, _SKETCH_AGG_SETTINGS):
        store.commit(append=[store.write(SALE_ID_SKETCHES, sketch_df)])


def estimate_distinct_sales(store: TableStore) -> DataFrame:
    """Estimate the distinct counts of stored, pending and total sales per origin."""
    return sketches.distinct_sale_estimates(store.read(SALE_ID_SKETCHES))


def publish_bloom_filter(store: TableStore, sales: DataFrame) -> None:
    """Write a Bloom filter of the sale keys, sized for the number of sales."""
    num_blocks = sketches.bloom_block_count(sales.count())
    bloom_filter = sketches.build_bloom_filter(sales, num_blocks)
    part = store.write(Table.like(BLOOM_FILTER, bloom_filter), bloom_filter)
    store.commit(replace=[part], marks={_FILTER_BLOCKS: num_blocks})


def screen_records(store: TableStore, records: DataFrame) -> DataFrame:
    """Return records that have a sale id, with `maybe_stored` false if they are definitely new."""
    bloom_filter = store.read(BLOOM_FILTER)
    num_blocks = store.marks[_FILTER_BLOCKS]
    return sketches.probe_bloom_filter(
        records_with_sale_id(records), bloom_filter, num_blocks
    )
