"""Tests for file I/O: landing folder ingestion and sales exports."""

import os
from datetime import date
from hashlib import sha256

import pytest
from pyspark.errors import PythonException

from tests import by_hand
from tests.builders import (
    timestamp_at,
    create_df,
    line,
    make_sale,
    make_sales_file,
    make_upload,
)
from tests.comparing import sort_rows, rows
from tests.scenario import (
    OUTCOME_COLUMNS,
    EXPECTED_OUTCOMES,
    SCENARIO_UPLOADS,
    assert_scenario_loaded,
)
from tillhouse.plans import ingest
from tillhouse.schemas import LOAD_REQUESTS, SALE_FIELDS, SALES, UPLOADS
from tillhouse.session import default_settings
from tillhouse.sources import landing
from tillhouse.sources.branch_files import export_sales


def test_landing_folder_round_trips_arbitrary_object_keys(spark, tmp_path):
    keys = [
        "",
        ".",
        "..",
        "../up",
        "/a//b/",
        "_x",
        ".x",
        "a.gz",
        "100%+~ *é\n",
        "x._COPYING_",
    ]
    keys += ["ç" * 300, "a" * 200 + ".", "a" * 200, "same", "same"]
    uploads = [
        make_upload(n - 3, key, bytes(range(n)), 0, "b/~") for n, key in enumerate(keys)
    ]
    landing_dir = str(tmp_path / "in box")
    landing.write_uploads(create_df(spark, UPLOADS, uploads), landing_dir)

    columns = "bucket_name", "object_key", "put_at", "content"
    expected = [
        (row["delivery_id"], *(row[name] for name in columns)) for row in uploads
    ]
    assert (
        rows(landing.read_uploads(spark, landing_dir), "upload_id", *columns)
        == expected
    )
    assert [path.name for path in tmp_path.iterdir()] == ["in box"]


def test_folder_load_matches_table_load(spark, lake, catalog, tmp_path):
    landing_dir = str(tmp_path / "landing")
    landing.write_uploads(create_df(spark, UPLOADS, SCENARIO_UPLOADS), landing_dir)
    assert (
        rows(ingest.load_folder(lake, landing_dir, catalog), *OUTCOME_COLUMNS)
        == EXPECTED_OUTCOMES
    )
    assert_scenario_loaded(lake)


def test_load_folder_discovers_files_of_any_name_depth_or_size(lake, catalog, tmp_path):
    landing_files = {
        "z/_deep/a=1/.b/V_N1_3": (5, make_sales_file(line("a", "3"))),
        "V_N1_2.txt": (9, make_sales_file(line("a", "2"), line("b", "2"))),
        "V_N1_1.csv": (9, make_sales_file(line("b", "1"))),
        "_hidden.csv": (1, make_sales_file(line("a", "4"))),
        ".empty": (1, b""),
        "V_N1_4.csv._COPYING_": (1, make_sales_file(line("c", "9"))),
        "V_N1_5.csv.draft": (1, make_sales_file(line("a", "9"))),
    }
    for name, (mtime, content) in landing_files.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (mtime, mtime))

    outcomes = ingest.load_folder(
        lake, str(tmp_path / "landing"), catalog, None, [".draft"]
    )
    assert rows(outcomes, "object_key", "status") == sorted(
        (key, "ignorado" if key.endswith(".draft") else "ok") for key in landing_files
    )
    assert rows(lake.read(SALES), "origem", "venda_id_origem", "quantidade") == [
        ("N1", "a", 3),
        ("N1", "b", 1),
        ("N1", "c", 9),
        ("hidden.csv", "a", 4),
    ]


def test_load_objects_reads_only_files_inside_bucket(spark, lake, catalog, tmp_path):
    (tmp_path / "landing/sub").mkdir(parents=True)
    (tmp_path / "landing/sub/_N1_1").write_bytes(make_sales_file(line("a")))
    (tmp_path / "outside").write_bytes(make_sales_file(line("b")))
    # Synthetic invalid keys, including path traversal attempts.
    invalid_keys = [
        "gone",
        "../outside",
        "sub/../../outside",
        str(tmp_path / "outside"),
        "sub",
        "",
    ]
    invalid_keys += ["sub/_N1_1/below", "x" * 300, "nul\x00"]
    locations = [("landing", key) for key in ["sub/_N1_1"] * 2 + invalid_keys] + [
        ("b", "sub/_N1_1")
    ]
    requests = [
        {
            "request_id": n,
            "requested_at": timestamp_at(n),
            "bucket_name": bucket,
            "object_key": key,
        }
        for n, (bucket, key) in enumerate(locations)
    ]
    requests = create_df(spark, LOAD_REQUESTS, requests).drop("origem")
    outcomes = ingest.load_objects(lake, requests, str(tmp_path / "landing"), catalog)
    expected_statuses = ["ok", "duplicado"] + ["ausente"] * 10
    assert rows(outcomes, "request_id", "status") == list(enumerate(expected_statuses))


def test_export_round_trips_sales(spark, tmp_path):
    branch_names = [
        "",
        " padded ",
        "a,b",
        'say "hi"',
        "two\nlines",
        "cr\rhere",
        "back\\",
        "é😀",
    ]
    sales = [
        make_sale(f"s{n}", f"{n - 2}.50", filial=branch_names[n % 8], venda_sk=-n)
        for n in range(300)
    ]
    sales += [
        make_sale("x", origem=origin, data_venda=date(9, 1, 2))
        for origin in ("", "../é", "N" * 300)
    ]
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, small_batch_conf):
        files = export_sales(create_df(spark, SALES, sales), str(tmp_path)).collect()

    assert (
        len(files) == len([path for path in tmp_path.rglob("*") if path.is_file()]) == 4
    )
    assert "VENDAS_../é_00090102_001.csv" in {file.file_name for file in files}
    for file in files:
        content = (tmp_path / file.path).read_bytes()
        expected = sort_rows(
            (s["venda_sk"], *(str(s[f]) for f in SALE_FIELDS))
            for s in sales
            if s["origem"] == file.origem
        )
        assert [record[1:] for record in by_hand.reference_records(content)] == [
            row[1:] for row in expected
        ]
        assert (file.records, file.size_bytes) == (len(expected), len(content))
        assert file.sha256 == sha256(content).hexdigest()


def test_export_is_idempotent_and_never_overwrites(spark, tmp_path):
    sales = create_df(spark, SALES, [make_sale("a")])
    assert rows(export_sales(sales, str(tmp_path))) == rows(
        export_sales(sales, str(tmp_path))
    )
    with pytest.raises(PythonException, match="already holds other sales"):
        export_sales(create_df(spark, SALES, [make_sale("b")]), str(tmp_path))
    contents = [path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()]
    assert contents == [make_sales_file(line("a"))]
