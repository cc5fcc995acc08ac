"""Tests for order-dependent operators, using both plain windows and range-partitioned groups."""

import random
from datetime import date
from itertools import accumulate

import pytest

from tests.builders import (
    timestamp_at,
    create_df,
    ledger_row,
    line,
    make_record,
    make_sales_file,
    make_upload,
)
from tests.comparing import sort_rows, rows
from tillhouse.functions.dates import DAY
from tillhouse.operators import arrivals, running
from tillhouse.operators.deliveries import resolve_versions
from tillhouse.operators.families import group_overlapping_files
from tillhouse.schemas import BRANCHES, LEDGER, LOAD_REQUESTS, RAW_RECORDS, UPLOADS
from tillhouse.session import default_settings
from tillhouse.sources.scratch import Scratch


@pytest.fixture(params=[10_000, 1], ids=["window", "ranges"])
def either_plan(spark, request, monkeypatch):
    monkeypatch.setattr(running, "MAX_WINDOW_ROWS", request.param)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.usefixtures("either_plan")
def test_sum_preceding_returns_exclusive_running_total(spark):
    values = random.Random(2).choices(range(-5, 50), k=500)
    data = [
        {"place": position, "value": value, "key": "hot"}
        for position, value in enumerate(values)
    ]
    data = create_df(spark, "key string, place int, value int", data)
    for partition_cols in ([], ["key"]):
        totals_df = running.sum_preceding(
            data, partition_cols, ["place"], {"before": "value"}, Scratch(spark)
        )
        assert rows(totals_df, "place", "before") == list(
            enumerate(accumulate([0, *values[:-1]]))
        )


@pytest.mark.usefixtures("either_plan")
def test_requests_resolve_to_latest_version_with_skewed_keys(spark):
    rng = random.Random(4)
    keys = ["hot"] * 8 + ["cold", "other"]
    uploads = [
        make_upload(n, rng.choice(keys), b"", rng.randint(20, 80)) for n in range(200)
    ]
    requests = [
        (n, timestamp_at(rng.randint(0, 99)), "landing", rng.choice([*keys, "gone"]))
        for n in range(300)
    ]

    def get_latest_delivery_id(as_of, key):
        versions = [
            u for u in uploads if u["object_key"] == key and u["put_at"] <= as_of
        ]
        return max(
            ((u["put_at"], u["delivery_id"]) for u in versions), default=(None, None)
        )[1]

    requests_df = create_df(
        spark,
        LOAD_REQUESTS,
        [dict(zip(LOAD_REQUESTS.columns, row)) for row in requests],
    )
    resolved_df = resolve_versions(
        requests_df, create_df(spark, UPLOADS, uploads), Scratch(spark)
    )
    expected = [
        (request_id, get_latest_delivery_id(as_of, key))
        for request_id, as_of, _, key in requests
    ]
    assert rows(resolved_df, "request_id", "delivery_id") == expected


@pytest.mark.usefixtures("either_plan")
def test_overwrites_are_diffed_against_previous_version(spark):
    old = make_sales_file(
        line("kept"), line("kept", "9"), line("edited"), line("gone"), line("")
    )
    new = make_sales_file(
        line(" kept\t"), line("edited", "01"), line("new"), line("new")
    )
    versions = [old, old, new, b"\xff", b""]
    uploads = [make_upload(n, "k", content) for n, content in enumerate(versions)]
    uploads.append(make_upload(9, "k", new, second=0.5, bucket="other"))
    assert rows(
        arrivals.diff_overwritten_files(create_df(spark, UPLOADS, uploads))
    ) == [
        (2, 1, 1, 1, 1, 1),
        (3, 2, 0, 3, 0, 0),
        (4, 3, 0, 0, 0, 0),
    ]


@pytest.mark.usefixtures("either_plan")
def test_sequence_gaps(spark):
    suffixes = ["000.csv", "003.csv", "3.csv", "FALHA_004.csv", "999999999.csv"]
    suffixes += ["001.csv\n", "001.CSV", "0000000002.csv", "falha_002.csv"]
    files = [
        ledger_row(suffix, original_name=f"VENDAS_X_20250801_{suffix}")
        for suffix in suffixes
    ]
    assert rows(arrivals.sequence_gaps(create_df(spark, LEDGER, files))) == [
        ("N1", "20250801", 1, 2, 2),
        ("N1", "20250801", 5, 999_999_998, 999_999_994),
    ]


def test_activity_gaps_include_leading_and_trailing_days(spark):
    active_days = [
        ("unlisted", 0),
        ("N1", 2),
        ("N1", 2),
        ("N1", 3),
        ("N1", 5),
        ("S2", 7),
    ]
    files = [
        ledger_row(str(n), origem=origin, received_at=timestamp_at((day + 1) * DAY - 1))
        for n, (origin, day) in enumerate(active_days)
    ]
    branches_df = create_df(
        spark, BRANCHES, [{"filial": name} for name in ("N1", "S2", "mute")]
    )
    expected_gaps = [
        ("N1", 1, 2),
        ("N1", 5, 5),
        ("N1", 7, 8),
        ("S2", 1, 7),
        ("mute", 1, 8),
    ]
    assert rows(
        arrivals.find_activity_gaps(branches_df, create_df(spark, LEDGER, files))
    ) == [
        (
            name,
            date(2025, 8, first_day),
            date(2025, 8, last_day),
            last_day - first_day + 1,
        )
        for name, first_day, last_day in expected_gaps
    ]
    assert arrivals.find_activity_gaps(
        branches_df, create_df(spark, LEDGER, [])
    ).isEmpty()


def test_overlapping_files_form_connected_components_across_long_chains(spark):
    rng = random.Random(6)
    files = [f"f{n:04d}" for n in rng.sample(range(9999), 500)]
    edges = [
        (file, f"link{n + offset}")
        for n, file in enumerate(files[:200])
        for offset in (0, 1)
    ]
    edges += [(file, " hot ") for file in files[200:300]]
    edges += [(rng.choice(files[300:]), f"r{rng.randint(0, 150)}") for _ in range(300)]
    edges += [(file, rng.choice([None, "", " "])) for file in files]

    components = {file: {file} for file in files}
    for sale_id in {sale_id for _, sale_id in edges if sale_id and sale_id.strip()}:
        merged = set().union(
            *(components[file] for file, other_id in edges if other_id == sale_id)
        )
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (
            file,
            min(members),
            len(members),
            sum(other_file in members for other_file, _ in edges),
        )
        for file, members in components.items()
    ]
    records = [make_record(file, n, sale_id) for n, (file, sale_id) in enumerate(edges)]
    records.append(make_record("apart", 2, "hot", origem="S2"))
    result_df = group_overlapping_files(create_df(spark, RAW_RECORDS, records))
    assert rows(result_df) == sort_rows([*expected, ("apart", "apart", 1, 1)])
