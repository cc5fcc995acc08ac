"""Tests for atomic table commits and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import create_df, ledger_row, make_sale
from tests.comparing import rows
from tillhouse.schemas import LEDGER, SALES, Table
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import Scratch, get_scratch_root
from tillhouse.sources.store import ConcurrentWriteError, TableStore

LEFT = Table("left_ids", {"id": "bigint"})
RIGHT = Table("right_ids", {"id": "bigint"})


def test_multi_table_commit_is_atomic_with_snapshot_isolation(spark, store):
    parts = store.write_all({LEFT: spark.range(2), RIGHT: spark.range(3)})
    reader = TableStore(spark, store.root.uri)
    assert reader.read(LEFT).count() == 0

    store.commit(append=parts)
    reader.refresh()
    store.commit(replace=[store.write(LEFT, spark.range(9))])
    assert (reader.read(LEFT).count(), reader.read(RIGHT).count()) == (2, 3)
    assert store.read(LEFT).count() == 9


def test_store_opens_latest_snapshot(spark, store):
    for n in range(1, 20):
        store.commit(marks={"number": n})
        assert TableStore(spark, store.root.uri).marks == {"number": n}


def test_stale_writer_raises_conflict_and_can_retry(spark, store):
    stale_writer = TableStore(spark, store.root.uri)
    store.commit(marks={"winner": "first"})
    with pytest.raises(ConcurrentWriteError):
        stale_writer.commit(marks={"winner": "second"})
    assert TableStore(spark, store.root.uri).marks == {"winner": "first"}
    stale_writer.commit(marks={"retried": True})
    assert stale_writer.marks == {"winner": "first", "retried": True}


def test_ledger_update_does_not_modify_external_files(spark, lake, tmp_path):
    files = [ledger_row("done"), ledger_row("open", status="falha")]
    create_df(spark, LEDGER, files).write.parquet(str(tmp_path / "old"))
    original_contents = {
        path: path.read_bytes() for path in (tmp_path / "old").iterdir()
    }

    lake.adopt({LEDGER: str(tmp_path / "old")})
    for old_status, new_status in [
        ("falha", "processando"),
        ("processando", "concluido"),
    ]:
        lake.commit(
            append=[
                lake.write_ledger_update(
                    lake.unfinished_ledger().replace(old_status, new_status)
                )
            ]
        )
        ledger_df = Lake(spark, lake.root.uri).read(LEDGER)
        assert rows(ledger_df, "file_id", "status") == [
            ("done", "concluido"),
            ("open", new_status),
        ]
    assert original_contents == {
        path: path.read_bytes() for path in (tmp_path / "old").iterdir()
    }


def test_scratch_uses_shared_root_and_deletes_only_its_own_directory(spark):
    with Scratch(spark) as other_scratch, Scratch(spark) as scratch:
        scratch_dir = Path(scratch.uri.removeprefix("file:"))
        assert scratch.stage(spark.range(3)).count() == 3
        assert get_scratch_root(spark).rstrip("/").endswith(str(scratch_dir.parent))
        with Scratch(spark):
            pass
        assert other_scratch.exists()
    assert scratch_dir.parent.exists() and not scratch_dir.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(session)


def test_new_surrogate_keys_do_not_collide_with_existing_keys(spark, lake):
    existing_ids = [-(2**63), 0, 7, 2**60, 2**63 - 1]
    existing_df = create_df(
        spark, SALES, [make_sale("a", venda_sk=row_id) for row_id in existing_ids]
    )
    lake.commit(append=[lake.write(SALES, existing_df)])
    for batch_df in (existing_df, existing_df.limit(0), existing_df):
        lake.commit(append=[lake.write_numbered(SALES, batch_df)])
    assert len(set(rows(lake.read(SALES), "venda_sk"))) == 15
