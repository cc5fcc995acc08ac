"""Table schemas, statuses and reason codes for the sales lake.

Column names, statuses and reason codes are in Portuguese to match the branches and their reports:
venda = sale, origem = origin (sender), filial = branch, linha = record, motivo = reason,
faturamento = revenue.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

PRICE = "decimal(12,2)"
AMOUNT = "decimal(14,2)"
REVENUE = "decimal(16,2)"
# Wide enough for any sum of amounts, so a load never fails on overflow while summing.
EXACT_SUM = "decimal(38,2)"

# The fields of a sales file, in their default order.
SALE_FIELDS = (
    "venda_id_origem",
    "data_venda",
    "filial",
    "produto",
    "categoria",
    "quantidade",
    "valor_unitario",
)
CSV_HEADER = ",".join(SALE_FIELDS) + "\n"
SALE_KEY = ["origem", "venda_id_origem"]
RECORD_KEY = ["file_id", "linha_origem"]
OBJECT_ADDRESS = ["bucket_name", "object_key"]


class FileStatus:
    """Processing status of a file in the ledger."""

    RECEIVED = "recebido"
    PROCESSING = "processando"
    COMPLETED = "concluido"
    DUPLICATE = "duplicado"
    FAILED = "falha"


class Outcome:
    """Result of a single attempt to load an object."""

    LOADED = "ok"
    DUPLICATE = "duplicado"
    FAILED = "falha"
    MISSING = "ausente"
    SKIPPED = "ignorado"


class Reason:
    """Quarantine reason codes, in the order the validation rules are applied."""

    SALE_ID = "venda_id_origem_ausente"
    DATE = "data_venda_invalida"
    QUANTITY = "quantidade_invalida"
    PRICE = "valor_unitario_invalido"
    PRODUCT = "produto_invalido_ou_incompativel"
    REPEATED = "duplicado_no_arquivo"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name and a mapping of column names to SQL types."""

    name: str
    columns: dict[str, str]

    @classmethod
    def like(cls, name: str, df: DataFrame) -> "Table":
        return cls(name, dict(df.dtypes))

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` in schema order, cast to their declared types."""
        casts = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        )
        return df.selectExpr(*casts)


UPLOADS = Table(
    "landing_objects",
    {
        "delivery_id": "bigint",
        "bucket_name": "string",
        "object_key": "string",
        "etag": "string",
        "put_at": "timestamp",
        "content": "binary",
    },
)
NOTIFICATIONS = Table(
    "bucket_notifications",
    {"notification_id": "bigint", "received_at": "timestamp", "body": "string"},
)
LOAD_REQUESTS = Table(
    "load_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "bucket_name": "string",
        "object_key": "string",
        "origem": "string",
    },
)
RAW_RECORDS = Table(
    "raw_records",
    {
        "file_id": "string",
        "linha_origem": "int",
        "origem": "string",
        "received_at": "timestamp",
        **dict.fromkeys(SALE_FIELDS, "string"),
    },
)
CATALOG = Table(
    "product_catalog", {"produto": "string", "categoria": "string", "valor_base": PRICE}
)
BRANCHES = Table("branches", {"filial": "string"})

COUNTERS = ["linhas_total", "linhas_validas", "linhas_rejeitadas"]
LEDGER = Table(
    "bronze_arquivos",
    {
        "file_id": "string",
        "original_name": "string",
        "origem": "string",
        "sha256": "string",
        "size_bytes": "bigint",
        "received_at": "timestamp",
        "bronze_uri": "string",
        "flow_run_id": "string",
        "status": "string",
        **dict.fromkeys(COUNTERS, "int"),
    },
)
SALES = Table(
    "silver_vendas",
    {
        "venda_sk": "bigint",
        "file_id": "string",
        "origem": "string",
        "filial": "string",
        "categoria": "string",
        "produto": "string",
        "venda_id_origem": "string",
        "data_venda": "date",
        "quantidade": "int",
        "valor_unitario": PRICE,
        "valor_total": AMOUNT,
        "linha_origem": "int",
        "ingested_at": "timestamp",
    },
)
REJECTS = Table(
    "silver_vendas_rejeitadas",
    {
        "id": "bigint",
        "file_id": "string",
        "linha_origem": "int",
        "payload_raw": "string",
        "motivo": "string",
        "detalhe": "string",
        "rejected_at": "timestamp",
    },
)
REMOVED_SALES = Table(
    "silver_vendas_removidas",
    {**SALES.columns, "reason": "string", "kept_venda_sk": "bigint"},
)
# Quarantined records that were later loaded into Silver and therefore appear in both tables.
RECOVERIES = Table(
    "silver_vendas_recuperadas",
    {"file_id": "string", "linha_origem": "int", "ingested_at": "timestamp"},
)

# Load attempts are applied in this sort order: by load, then by position within the load.
_ARRIVAL_COLUMNS = {
    "loaded_at": "timestamp",
    "requested_at": "timestamp",
    "request_id": "bigint",
    "record_index": "int",
}
ARRIVAL = list(_ARRIVAL_COLUMNS)

ARCHIVE = Table(
    "bronze",
    {
        "sha256": "string",
        "original_name": "string",
        "origem": "string",
        "size_bytes": "bigint",
        "bronze_uri": "string",
        **_ARRIVAL_COLUMNS,
        "content": "binary",
    },
)
ARCHIVED_COPIES = Table(
    "bronze_objects",
    {
        "archive_id": "bigint",
        "sha256": "string",
        "original_name": "string",
        "origem": "string",
        "ingest_date": "date",
        "content": "binary",
    },
)
OUTCOMES = Table(
    "load_outcomes",
    {
        "flow_run_id": "string",
        **_ARRIVAL_COLUMNS,
        "bucket_name": "string",
        "object_key": "string",
        "origem": "string",
        "delivery_id": "bigint",
        "sha256": "string",
        "file_id": "string",
        "status": "string",
        "validas": "bigint",
        "rejeitadas": "bigint",
        "gravadas": "bigint",
        "faturamento": EXACT_SUM,
        # Lake-wide KPIs immediately after the attempt.
        "faturamento_total": EXACT_SUM,
        "quantidade_vendas": "bigint",
        "ticket_medio": AMOUNT,
    },
)
# One row per delivered version of a watched file; `modified` is in nanoseconds.
LANDED_FILES = Table(
    "landed_files",
    {
        "location": "string",
        "modified": "bigint",
        "size": "bigint",
        "lake_version": "bigint",
    },
)
EVENTS = Table(
    "arrival_events",
    {
        "notification_id": "bigint",
        "record_index": "int",
        "received_at": "timestamp",
        "event": "string",
        "resource_id": "string",
        "bucket_name": "string",
        "object_key": "string",
        "origem": "string",
        "object_id": "string",
    },
)

_GOLD_COLUMNS = {
    "quantidade_vendas": "bigint",
    "ticket_medio": AMOUNT,
    "atualizado_em": "timestamp",
}
GOLD_OVERALL = Table(
    "gold_kpis_gerais", {"id": "int", "faturamento_total": REVENUE, **_GOLD_COLUMNS}
)
GOLD_BRANCHES = Table(
    "gold_vendas_por_filial",
    {"filial": "string", "faturamento": REVENUE, **_GOLD_COLUMNS},
)
GOLD_CATEGORIES = Table(
    "gold_vendas_por_categoria",
    {"categoria": "string", "faturamento": REVENUE, **_GOLD_COLUMNS},
)
GOLD_PRODUCTS = Table(
    "gold_vendas_por_produto",
    {
        "produto": "string",
        "categoria": "string",
        "faturamento": REVENUE,
        **_GOLD_COLUMNS,
    },
)
GOLD_TABLES = (GOLD_OVERALL, GOLD_BRANCHES, GOLD_CATEGORIES, GOLD_PRODUCTS)
