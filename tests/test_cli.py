"""Tests for the CLI, using synthetic input files."""

from collections import Counter

import pytest

from tests.builders import (
    PRODUCTS,
    create_df,
    ledger_row,
    line,
    make_notification,
    make_record,
    make_reject,
    make_sale,
    make_sales_file,
    make_upload,
)
from tests.comparing import rows
from tillhouse import cli, schemas
from tillhouse.operators import validation
from tillhouse.schemas import GOLD_BRANCHES, REJECTS, Reason
from tillhouse.sources.dataset import table_path
from tillhouse.sources.lake import Lake
from tillhouse.streaming.index import MONITORS


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and parses the printed table into rows."""

    def run_command(*args: str) -> list[list[str]]:
        cli.main(args, spark)
        table_lines = [
            text
            for text in capsys.readouterr().out.splitlines()
            if text.startswith("|")
        ]
        return [
            [cell.strip() for cell in text.split("|")[1:-1]] for text in table_lines[1:]
        ]

    return run_command


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    input_dir = str(tmp_path_factory.mktemp("data"))
    records_without_ids = [
        make_record("f2", line_number, "") for line_number in range(3, 23)
    ]
    tables = {
        schemas.CATALOG: PRODUCTS,
        schemas.UPLOADS: [
            make_upload(n, f"V_N1_{n}", make_sales_file(line(f"u{n}"))) for n in (1, 2)
        ],
        schemas.NOTIFICATIONS: [make_notification(1, 9, "V_N1_1")],
        schemas.RAW_RECORDS: [
            make_record("f2", 2, "a", quantidade="3"),
            *records_without_ids,
        ],
        schemas.LEDGER: [ledger_row("f1")],
        schemas.SALES: [make_sale("a"), make_sale("a")],
        schemas.REJECTS: [make_reject(line("b"), Reason.PRODUCT)],
    }
    for table, table_rows in tables.items():
        create_df(spark, table, table_rows).coalesce(1).write.parquet(
            table_path(input_dir, table)
        )
    return input_dir


def test_end_to_end_with_generated_files(spark, tmp_path, run):
    catalog_path = tmp_path / "catalog.csv"
    catalog_path.write_text('categoria,produto,valor_base\nCozinha,"Panela, 2""",10\n')
    path_args = {
        name: f"--{name}={tmp_path / name}" for name in ("lake", "folder", "reports")
    }
    catalog_arg = f"--catalog={catalog_path}"

    def generate_files(*args: str) -> None:
        run("generate", catalog_arg, path_args["folder"], "--date=2025-08-01", *args)

    with pytest.raises(SystemExit, match="no lake"):
        run("refresh-gold", path_args["lake"])
    generate_files("N1", "N2", "S1", "S2")
    assert (
        run("watch", "--once", catalog_arg, path_args["lake"], path_args["folder"])[0][
            2
        ]
        == "80"
    )
    generate_files("N1", "--sequence=2", "--scenario=invalid")
    generate_files("N2", "--sequence=2", "--scenario=repeated")
    generate_files("N1")
    generate_files("S2", "--sequence=2")
    assert run("load", catalog_arg, path_args["lake"], path_args["folder"]) == [
        ["duplicado", "4", "0", "0", "0"],
        ["ok", "3", "53", "7", "53"],
    ]

    (summary,) = run("inspect", path_args["lake"], path_args["reports"])
    assert summary[:5] + summary[7:] == ["7", "0", "133", "0", "4", "7", "2"]
    assert run(
        "sql", path_args["lake"], "SELECT faturamento_total FROM gold_kpis_gerais"
    ) == [[summary[5]]]
    lake = Lake(spark, str(tmp_path / "lake"))
    sales_by_branch = dict(
        rows(lake.read(GOLD_BRANCHES), "filial", "quantidade_vendas")
    )
    assert sales_by_branch == {"N1": 35, "N2": 38, "S1": 20, "S2": 40}
    reason_counts = Counter(reason for (reason,) in rows(lake.read(REJECTS), "motivo"))
    assert reason_counts == {**dict.fromkeys(validation.RULES, 1), Reason.REPEATED: 2}


def test_commands_run_on_adopted_lake(run, data, tmp_path):
    lake_arg = f"--lake={tmp_path}/lake"
    catalog_arg = f"--catalog={table_path(data, schemas.CATALOG)}"
    uploads_arg = f"--uploads={table_path(data, schemas.UPLOADS)}"
    notifications_arg = f"--notifications={table_path(data, schemas.NOTIFICATIONS)}"
    records_arg = f"--records={table_path(data, schemas.RAW_RECORDS)}"

    assert run("adopt", lake_arg, f"--data={data}")[0][1] == "20.00"
    assert run("repair", lake_arg) == [["duplicate", "1"]]
    assert run("reprocess", lake_arg, catalog_arg) == [["recovered", "1"]]
    assert run("correct", lake_arg, catalog_arg, records_arg) == [["updated", "1"]]
    assert (
        run("watch", "--once", lake_arg, catalog_arg, uploads_arg, notifications_arg)[
            0
        ][1]
        == "50.00"
    )
    outcomes = run(
        "request",
        lake_arg,
        catalog_arg,
        uploads_arg,
        "landing",
        "V_N1_1",
        "V_N1_2",
        "gone",
    )
    assert [row[:2] for row in outcomes] == [
        ["ausente", "1"],
        ["duplicado", "1"],
        ["ok", "1"],
    ]
    assert run("compact", lake_arg)[1] == ["silver_vendas", "4", "4", "60.00", "1"]
    assert run("sql", lake_arg, "SELECT faturamento_total FROM gold_kpis_gerais") == [
        ["60.00"]
    ]
    assert run("verify", lake_arg) == [["hash of f1", "1", "0", "0", "0", "missing"]]
    assert [row[-1] for row in run("audit", lake_arg)] == ["no_counters"]
    assert run("reconcile", lake_arg, f"--reports={tmp_path}/reports") == []
    assert run("export", lake_arg, f"--folder={tmp_path}/out")[0][4] == "4"
    rebuild_output = run(
        "rebuild",
        f"--lake={tmp_path}/new",
        catalog_arg,
        f"--archive={tmp_path}/lake/bronze",
    )
    assert rebuild_output == [["ok", "2", "2", "0", "2"]]


@pytest.mark.parametrize("name", MONITORS)
def test_every_monitor_runs(run, data, tmp_path, name):
    assert (
        len(run("monitor", name, "--once", f"--data={data}", f"--reports={tmp_path}"))
        == 1
    )


def test_query_does_not_overwrite_existing_output(spark, run, data, tmp_path):
    args = "query", "kpis_overall", f"--data={data}", f"--output={tmp_path}/result"
    run(*args)
    with pytest.raises(SystemExit, match="already exists"):
        run(*args)
    assert rows(spark.read.parquet(f"{tmp_path}/result")) == [(20, 2, 10)]
