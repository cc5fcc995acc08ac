"""Test data builders. All branches, products and sales are synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import md5
from itertools import count
from urllib.parse import quote_plus

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import CSV_HEADER, Table

START = datetime(2025, 8, 1)
PRODUCTS = [
    {"produto": "Panela", "categoria": "Cozinha", "valor_base": Decimal("10.00")},
    {"produto": "Regador", "categoria": "Jardim", "valor_base": Decimal("25.50")},
    {
        "produto": 'Lençol "Sol", azul',
        "categoria": "Cama, Banho",
        "valor_base": Decimal("80.00"),
    },
]
_ids = count(1)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def create_df(spark: SparkSession, table: Table | str, rows: list[dict]) -> DataFrame:
    schema = StructType.fromDDL(table.ddl if isinstance(table, Table) else table)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def line(
    sale_id, quantity="1", price="10.00", branch="N1", product="Panela,Cozinha"
) -> str:
    return f"{sale_id},2025-08-01,{branch},{product},{quantity},{price}"


def make_sales_file(*lines: str) -> bytes:
    return (CSV_HEADER + "".join(f"{text}\n" for text in lines)).encode()


def make_upload(
    delivery_id: int, key: str, content: bytes, second=None, bucket="landing"
) -> dict:
    return {
        "delivery_id": delivery_id,
        "bucket_name": bucket,
        "object_key": key,
        "etag": md5(content).hexdigest(),
        "put_at": timestamp_at(delivery_id if second is None else second),
        "content": content,
    }


def make_notification(notification_id: int, second: float, *keys: str) -> dict:
    records = [
        {"s3": {"bucket": {"name": "landing"}, "object": {"key": quote_plus(k)}}}
        for k in keys
    ]
    body = json.dumps({"Records": records})
    return {
        "notification_id": notification_id,
        "received_at": timestamp_at(second),
        "body": body,
    }


def make_record(
    file_id: str, line_number: int, sale_id: str | None, **overrides
) -> dict:
    return {
        "file_id": file_id,
        "linha_origem": line_number,
        "origem": "N1",
        "received_at": START,
        "venda_id_origem": sale_id,
        "data_venda": "2025-08-01",
        "filial": "N1",
        "produto": "Panela",
        "categoria": "Cozinha",
        "quantidade": "1",
        "valor_unitario": "10.00",
        **overrides,
    }


def make_sale(sale_id: str, amount="10.00", **overrides) -> dict:
    return {
        "venda_sk": next(_ids),
        "file_id": "f1",
        "origem": "N1",
        "filial": "N1",
        "categoria": "Cozinha",
        "produto": "Panela",
        "venda_id_origem": sale_id,
        "data_venda": date(2025, 8, 1),
        "quantidade": 1,
        "valor_unitario": Decimal(amount),
        "valor_total": Decimal(amount),
        "linha_origem": 2,
        "ingested_at": START,
        **overrides,
    }


def ledger_row(file_id: str, **overrides) -> dict:
    return {
        "file_id": file_id,
        "original_name": "VENDAS_N1_20250801_001.csv",
        "origem": "N1",
        "sha256": f"hash of {file_id}",
        "size_bytes": 100,
        "received_at": START,
        "status": "concluido",
        **overrides,
    }


def make_reject(payload: str, reason: str, **overrides) -> dict:
    return {
        "id": next(_ids),
        "file_id": "f1",
        "linha_origem": 2,
        "payload_raw": payload,
        "motivo": reason,
        "rejected_at": START,
        **overrides,
    }
