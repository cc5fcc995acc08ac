"""Parse object store webhook notifications into arrival events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.objects import form_decode, origin
from tillhouse.schemas import EVENTS

# The event name and resource prefix that consumers of arrival events subscribe to.
ARRIVAL_EVENT = "vendas.arquivo.recebido"
RESOURCE_PREFIX = "minio.object."

_STRICT_JSON = {"allowSingleQuotes": "false"}
# Elements are read as strings and parsed individually, so a malformed one doesn't affect the rest.
_ENVELOPE_SCHEMA = (
    "bodies array<struct<Records: array<string>>>, seal string, _corrupt_record string"
)
_ELEMENT_SCHEMA = (
    "s3 struct<bucket: struct<name: string>, object: struct<key: string, eTag: string>>"
)


def parse_notification_body(body: Column | str) -> Column:
    """Parse a body's valid records into index, bucket, key (encoded and decoded) and object id.

    Returns an empty array unless the body is one well-formed JSON object with a `Records` array.
    """
    # The JSON parser stops after the first value, so an envelope is used to detect trailing data.
    # A body can't close the envelope early (it can't contain its own hash) or add a key undetected.
    checksum = F.sha2(body, 256)
    envelope_json = F.concat(
        F.lit('{"bodies":['), body, F.lit('],"seal":"'), checksum, F.lit('"}')
    )

    def extract_records_if_valid(envelope: Column) -> Column:
        is_intact = (envelope["seal"] == checksum) & (
            F.size(F.json_object_keys(envelope_json)) == 2
        )
        is_valid = (
            is_intact
            & envelope["_corrupt_record"].isNull()
            & (F.size(envelope["bodies"]) == 1)
        )
        return F.when(is_valid, F.get(envelope["bodies"], 0)["Records"])

    parsed = F.array(F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON))
    elements = F.get(F.transform(parsed, extract_records_if_valid), 0)
    # Read as text, a string containing JSON looks like an object. Such a string needs escapes, so
    # only bodies with a backslash are also parsed as variants to tell the two apart.
    variant_body = F.when(
        F.contains(body, F.lit("\\")), F.from_json(body, "Records array<variant>")
    )
    records = F.zip_with(
        elements, F.coalesce(variant_body["Records"], F.array()), _parse_element
    )
    objects = F.transform(
        records,
        lambda record, index: F.struct(
            index.alias("record_index"),
            record["bucket"]["name"].alias("bucket_name"),
            record["object"]["key"].alias("encoded_key"),
            form_decode(record["object"]["key"]).alias("object_key"),
            record["object"]["eTag"].alias("object_id"),
        ),
    )
    valid_objects = F.filter(
        objects, lambda obj: (obj["bucket_name"] != "") & (obj["object_key"] != "")
    )
    return F.coalesce(valid_objects, F.array())


def _parse_element(text: Column, variant: Column) -> Column:
    is_string = F.schema_of_variant(variant).eqNullSafe("STRING")
    return F.when(~is_string, F.from_json(text, _ELEMENT_SCHEMA, _STRICT_JSON)["s3"])


def explode_events(notifications: DataFrame) -> DataFrame:
    """Return one event per valid record, without deduplicating. Supports streaming DataFrames."""
    objects = notifications.select(
        "notification_id", "received_at", F.inline(parse_notification_body("body"))
    )
    event_cols = {
        "event": F.lit(ARRIVAL_EVENT),
        "resource_id": F.concat(
            F.lit(RESOURCE_PREFIX), "bucket_name", F.lit("/"), "object_key"
        ),
        "origem": origin("object_key"),
    }
    return objects.withColumns(event_cols).select(*EVENTS.columns)


def arrival_events(notifications: DataFrame) -> DataFrame:
    """Return the deduplicated events of a notification log.

    Deduplication runs after parsing because events are far smaller than notification bodies.
    """
    return explode_events(notifications).distinct()
