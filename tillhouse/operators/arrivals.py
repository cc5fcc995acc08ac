"""Monitor incoming files for header drift, overwrites, and late or missing deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import first_record, split_fields
from tillhouse.functions.dates import utc_date
from tillhouse.functions.fields import parse_date
from tillhouse.functions.money import null_to_zero
from tillhouse.functions.objects import is_utf8
from tillhouse.operators import records
from tillhouse.operators.deliveries import fingerprint_columns
from tillhouse.operators.running import max_preceding
from tillhouse.operators.validation import clean_fields
from tillhouse.schemas import OBJECT_ADDRESS, SALE_FIELDS
from tillhouse.sources.scratch import Scratch

_NUMBERED_NAME = r"^VENDAS_[^_]+_([0-9]{8})(?:_FALHA)?_([0-9]{1,9})\.csv\z"


def header_layouts(uploads: DataFrame) -> DataFrame:
    """List the distinct headers of readable uploads, reporting missing and duplicate fields."""
    content = F.col("content")
    header = F.array_join(split_fields(F.col("first_line")), ",")
    layouts = (
        uploads.where((F.length(content) > 0) & is_utf8(content))
        .select("put_at", first_record(content.cast("string")).alias("first_line"))
        .groupBy(header.alias("header"))
        .agg(
            F.count("*").alias("uploads"),
            F.min("put_at").alias("first_put_at"),
            F.max("put_at").alias("last_put_at"),
        )
    )
    known_fields = F.filter(
        F.split("header", ","), lambda name: name.isin(*SALE_FIELDS)
    )
    return layouts.select(
        "header",
        F.array_join(F.array_except(F.lit(list(SALE_FIELDS)), known_fields), ",").alias(
            "missing"
        ),
        (F.size(known_fields) > F.size(F.array_distinct(known_fields))).alias(
            "repeats_field"
        ),
        "uploads",
        "first_put_at",
        "last_put_at",
    )


def diff_overwritten_files(uploads: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged sale ids for each overwrite with new content.

    Versions are compared by hash first, so only those directly before or after a change are parsed.
    """
    scratch = Scratch(uploads.sparkSession)
    order_by = ["put_at", "delivery_id"]
    version = F.struct(
        *order_by,
        *(column.alias(name) for name, column in fingerprint_columns().items()),
    )
    versions = uploads.select(*OBJECT_ADDRESS, *order_by, version.alias("version"))
    overwrites, size_metrics = scratch.stage_measured(
        max_preceding(
            versions, OBJECT_ADDRESS, order_by, {"previous": "version"}, scratch
        )
        .where(F.col("version.sha256") != F.col("previous.sha256"))
        .select(
            "delivery_id",
            F.col("previous.delivery_id").alias("previous_delivery_id"),
            (F.col("version.size_bytes") + F.col("previous.size_bytes")).alias("size"),
        ),
        total=null_to_zero(F.sum("size")),
        largest=null_to_zero(F.max("size")),
    )

    version_id_map = F.create_map(
        F.lit(True), "delivery_id", F.lit(False), "previous_delivery_id"
    )
    versions_to_diff = overwrites.select(
        "delivery_id", F.explode(version_id_map).alias("is_new", "version_id")
    )
    contents = uploads.select(F.col("delivery_id").alias("version_id"), "content")
    files = contents.join(versions_to_diff, "version_id")
    passthrough_columns = ["delivery_id", "is_new"]
    if size_metrics["largest"] > records.MAX_WHOLE_FILE_BYTES:
        parsed = records.parse_large_files(
            files, passthrough_columns, size_metrics["total"]
        )
    else:
        parsed = records.parse_records(files, passthrough_columns)
    counts = _diff_versions(parsed)
    return (
        overwrites.drop("size")
        .join(counts, "delivery_id", "left")
        .fillna(0, counts.columns)
    )


def _diff_versions(parsed: DataFrame) -> DataFrame:
    """Count sale ids by delivery and change type, comparing each id's first record per version."""
    records_with_id = clean_fields(parsed).where(F.col("venda_id_origem") != "")
    is_new = F.col("is_new")
    record = F.struct("linha_origem", F.struct(*SALE_FIELDS[1:]).alias("values"))
    sale_versions = records_with_id.groupBy("delivery_id", "venda_id_origem").agg(
        F.min(F.when(is_new, record))["values"].alias("new"),
        F.min(F.when(~is_new, record))["values"].alias("old"),
    )
    new, old = F.col("new"), F.col("old")
    change_conditions = {
        "added": old.isNull(),
        "removed": new.isNull(),
        "changed": new != old,
        "unchanged": new == old,
    }
    counts = (
        F.count_if(condition).alias(name)
        for name, condition in change_conditions.items()
    )
    return sale_versions.groupBy("delivery_id").agg(*counts)


def find_activity_gaps(branches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find the periods within the ledger's date range in which a listed branch sent no files.

    Gaps are computed between distinct active days, so a branch's window has at most one row per day.
    """
    arrival_days = ledger.select(
        F.col("origem").alias("filial"), utc_date("received_at").alias("day")
    )
    date_range = arrival_days.agg(
        F.struct(F.min("day").alias("first"), F.max("day").alias("last"))
    ).scalar()
    active_days = arrival_days.distinct().join(branches, "filial", "left_semi")
    end_sentinels = branches.select(
        "filial", F.date_add(date_range["last"], 1).alias("day")
    )

    previous_day = F.lag("day").over(Window.partitionBy("filial").orderBy("day"))
    return (
        active_days.union(end_sentinels)
        .withColumn("previous", previous_day)
        .select(
            "filial",
            F.coalesce(F.date_add("previous", 1), date_range["first"]).alias(
                "first_day"
            ),
            F.date_sub("day", 1).alias("last_day"),
        )
        .withColumn("silent_days", F.datediff("last_day", "first_day") + 1)
        .where("silent_days > 0")
    )


def delivery_delays(ledger: DataFrame) -> DataFrame:
    """Summarize, per origin, the delay in days from the date in a file's name to its arrival.

    A daily file is on time until the end of the next day, to allow for time zone differences.
    """
    date_digits = F.regexp_extract("original_name", _NUMBERED_NAME, 1)
    file_date = parse_date(
        F.regexp_replace(date_digits, "(.{4})(.{2})(.{2})", "$1-$2-$3")
    )
    delay = F.col("delay")
    return (
        ledger.withColumn("delay", F.datediff(utc_date("received_at"), file_date))
        .groupBy("origem")
        .agg(
            F.count("*").alias("files"),
            F.count_if(delay.isNull()).alias("undated"),
            F.count_if(delay < 0).alias("dated_ahead"),
            F.count_if(delay > 1).alias("late"),
            F.avg(F.when(delay > 1, delay)).alias("mean_days_when_late"),
            F.max(delay).alias("max_days"),
        )
    )


def sequence_gaps(ledger: DataFrame) -> DataFrame:
    """Find ranges of missing file sequence numbers per origin and batch date."""
    batch_key = ["origem", "batch_date"]
    sequence_numbers = (
        ledger.where(F.col("original_name").rlike(_NUMBERED_NAME))
        .select(
            "origem",
            F.regexp_extract("original_name", _NUMBERED_NAME, 1).alias("batch_date"),
            F.regexp_extract("original_name", _NUMBERED_NAME, 2)
            .cast("bigint")
            .alias("number"),
        )
        .distinct()
    )
    scratch = Scratch(ledger.sparkSession)
    return (
        max_preceding(
            sequence_numbers, batch_key, ["number"], {"previous": "number"}, scratch
        )
        .select(
            *batch_key,
            (F.coalesce("previous", F.lit(0)) + 1).alias("first_missing"),
            (F.col("number") - 1).alias("last_missing"),
        )
        .withColumn("missing_files", F.col("last_missing") - F.col("first_missing") + 1)
        .where("missing_files > 0")
    )
