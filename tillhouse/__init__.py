"""Spark pipelines that turn sales files from store branches into validated analytics tables."""

from tillhouse.plans.gold import refresh_gold
from tillhouse.plans.ingest import (
    load_folder,
    load_objects,
    load_requests,
    load_uploads,
    rebuild,
)
from tillhouse.plans.inspection import inspect_lake
from tillhouse.session import build_session
from tillhouse.sources.lake import Lake
from tillhouse.sources.store import TableStore

__version__ = "0.1.0"
__all__ = [
    "Lake",
    "TableStore",
    "build_session",
    "inspect_lake",
    "load_folder",
    "load_objects",
    "load_requests",
    "load_uploads",
    "rebuild",
    "refresh_gold",
]
