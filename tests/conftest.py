import os
import time
from pathlib import Path

import duckdb
import pytest

from tests.builders import PRODUCTS, create_df
from tillhouse.schemas import CATALOG
from tillhouse.session import build_session
from tillhouse.sources.lake import Lake
from tillhouse.sources.store import TableStore


@pytest.fixture(scope="session")
def spark():
    # collect() returns naive timestamps in the process time zone, so pin it to UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def duck(data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        yield connection


@pytest.fixture(scope="session")
def catalog(spark):
    return create_df(spark, CATALOG, PRODUCTS)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))
