"""Test that streaming jobs match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from areashift import cli
from areashift.periods import PERIOD_CONF_KEY
from areashift.sources import files as storage
from areashift.sources.tables import RawTables
from areashift.streaming import census
from areashift.streaming.upserts import FileStreamSource, UpsertTable
from tests.expected import assert_same_rows, get_physical_plan
from tests.made_up import DEFAULT_ACTIVITY_ROW, DEFAULT_PREMISES_ROW, write_raw


@pytest.fixture
def inbox(tmp_path):
    return FileStreamSource(str(tmp_path / "inbox"), files_per_batch=1)


def write_input_files(source, table_name, *batches):
    """Write each batch of rows to a new Parquet file in the stream's input directory."""
    for rows in batches:
        input_dir = Path(source.folder)
        write_raw(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table_name, rows
        )


def list_data_files(warehouse):
    return set(Path(warehouse.root).rglob("part-*"))


def test_late_and_duplicate_activities_are_counted_once_in_event_month(
    inbox, warehouse, caplog
):
    pharmacy_row = DEFAULT_ACTIVITY_ROW | {"desc_epigrafe": "FARMACIA"}
    invalid_rows = [
        DEFAULT_ACTIVITY_ROW | {"id_local": None},
        DEFAULT_ACTIVITY_ROW | {"id_barrio_local": None},
        DEFAULT_ACTIVITY_ROW | {"fecha": "202213"},
    ]
    write_input_files(
        inbox,
        "activities",
        invalid_rows,
        [
            pharmacy_row,
            pharmacy_row | {"id_local": 2},
            DEFAULT_ACTIVITY_ROW | {"fecha": "202606"},
        ],
    )
    census.stream_venue_counts(inbox, warehouse).awaitTermination()
    initial_files = list_data_files(warehouse)
    assert "ignored 1 rows outside" in caplog.text

    write_input_files(
        inbox,
        "activities",
        [DEFAULT_ACTIVITY_ROW, DEFAULT_ACTIVITY_ROW],
        [pharmacy_row],
    )
    census.stream_venue_counts(inbox, warehouse).awaitTermination()
    counts_df = census.LIVE_VENUE_COUNTS.read(warehouse).select(
        "id_barrio_local", "fecha", "premises", "venues"
    )
    assert_same_rows(counts_df, [(101, "202301", 2, 1), (101, "202606", 1, 1)])
    assert all(path.exists() for path in initial_files)


def record(local_id, month, seq, business_name):
    return DEFAULT_PREMISES_ROW | {
        "id_local": local_id,
        "fecha": month,
        "seq": seq,
        "rotulo": business_name,
    }


def latest(warehouse):
    return census.LATEST_PREMISES.read(warehouse).select("id_local", "seq", "rotulo")


def test_crash_during_commit_loses_no_records(inbox, warehouse, monkeypatch):
    def corrupt_files_and_fail(spark, manifest_path, content):
        # Simulate the partial writes that a crash could leave behind.
        for path in [
            Path(manifest_path),
            *(list_data_files(warehouse) - committed_files),
        ]:
            path.write_bytes(b"cut short")
        raise OSError("stopped during the swap")

    initial_rows = [
        record(1, "202305", 1, "new"),
        record(2, "202301", 2, "gone"),
        record(3, "202305", 3, "typo"),
    ]
    write_input_files(inbox, "premises", initial_rows)
    census.stream_latest_premises(inbox, warehouse).awaitTermination()
    committed_files = list_data_files(warehouse)
    write_input_files(
        inbox,
        "premises",
        [record(1, "202301", 4, "late"), record(3, "202305", 5, None)],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(storage, "write_json", corrupt_files_and_fail)
        census.stream_latest_premises(inbox, warehouse).awaitTermination()
    assert_same_rows(latest(warehouse), [(1, 1, "new"), (2, 2, "gone"), (3, 3, "typo")])

    census.stream_latest_premises(inbox, warehouse).awaitTermination()
    assert_same_rows(latest(warehouse), [(1, 1, "new"), (2, 2, "gone"), (3, 5, None)])


def test_small_batches_are_compacted_without_rewriting_base_files(inbox, warehouse):
    write_input_files(
        inbox, "premises", [record(n, "202301", n, "old") for n in range(20_000)]
    )
    census.stream_latest_premises(inbox, warehouse).awaitTermination()
    base_files = list_data_files(warehouse)
    write_input_files(
        inbox, "premises", *([record(n, "202302", 0, "new")] for n in range(7))
    )
    census.stream_latest_premises(inbox, warehouse).awaitTermination()
    assert base_files < list_data_files(warehouse)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(warehouse) - base_files
        )
        <= 2 * 7
    )
    assert len(latest(warehouse).inputFiles()) == len(base_files) + 2
    assert_same_rows(
        latest(warehouse),
        [(n, 0, "new") if n < 7 else (n, n, "old") for n in range(20_000)],
    )


def test_stream_respects_period_option(spark, inbox, warehouse):
    write_input_files(
        inbox,
        "premises",
        [record(1, "202606", 1, "june"), record(1, "202701", 2, "january")],
    )
    command = [
        "stream",
        "latest-premises",
        "--inbox",
        inbox.folder,
        "--warehouse",
        warehouse.root,
    ]
    try:
        assert cli.main(["--period", "soon", *command]) == 1
        assert cli.main(["--period", "202202-202712", *command]) == 0
    finally:
        spark.conf.unset(PERIOD_CONF_KEY)
    assert_same_rows(latest(warehouse), [(1, 2, "january")])


def test_live_panel_micro_batch_shuffles_each_join_side_once(
    spark, odd_dir, inbox, warehouse, monkeypatch
):
    original_commit, plans = UpsertTable._commit, []
    monkeypatch.setattr(
        UpsertTable,
        "_commit",
        lambda *args: plans.append(get_physical_plan(args[-1]))
        or original_commit(*args),
    )
    write_input_files(
        inbox,
        "premises",
        [record(1, "202301", 2, "later"), record(1, "202301", 1, "first")],
    )
    census.stream_panel(
        inbox, RawTables(spark, odd_dir)["activities"], warehouse
    ).awaitTermination()
    assert [plan.split("\n\n")[0].count("Exchange") for plan in plans] == [2]
    assert_same_rows(
        census.LIVE_PANEL.read(warehouse).select("local_id", "rotulo"), [(1, "FIRST")]
    )
