"""Test the sharded log: arrival ordering of slices, idempotent appends and retention."""

from datetime import timedelta
from pathlib import Path

import pytest

from clickloom import schemas
from clickloom.functions.times import DAY
from clickloom.jobs.retention import list_expired_folders, replay_log, trim_log
from clickloom.sources.folders import Folder
from clickloom.sources.log import RecordsExpiredError, ShardedLog
from clickloom.sources.versioned import Batch
from tests.compare import collect_sorted_rows
from tests.rows import NOON, at, make_df

ARRIVAL_TIMES = [
    at(days=-2),
    at(microseconds=-1),
    NOON,
    at(hours=5),
    at(days=1),
    at(days=30),
]
WEEK_LATER = at(days=7)


@pytest.fixture
def records(spark):
    return make_df(
        spark,
        schemas.LOG_RECORD,
        [
            (seq, arrival_ts, "s", seq % 2, "k", "p")
            for seq, arrival_ts in enumerate(ARRIVAL_TIMES)
        ],
    )


def collect_seqs(df):
    return [seq for (seq,) in collect_sorted_rows(df.select("seq"))]


def get_file_mtimes(folder: Path):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*.parquet")}


def stop(*_):
    raise InterruptedError


def test_file_mtimes_follow_period_order(spark, records, tmp_path):
    ShardedLog(spark, str(tmp_path), DAY).append(records)
    period_mtimes = sorted(
        {
            (path.relative_to(tmp_path).parts[0], mtime)
            for path, mtime in get_file_mtimes(tmp_path).items()
        }
    )
    assert len(period_mtimes) == 4 and all(
        earlier[1] < later[1]
        for earlier, later in zip(period_mtimes, period_mtimes[1:])
    )


def test_retry_completes_interrupted_batch_without_duplicates(
    spark, records, tmp_path, monkeypatch
):
    def move_then_fail(folder, name, new_name, original_move=Folder.move):
        stop(original_move(folder, name, new_name))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_then_fail)
        ShardedLog(spark, str(tmp_path), DAY).append(records, batch=Batch("w", 0))
    assert collect_seqs(ShardedLog(spark, str(tmp_path)).read()) == [0]
    for _ in range(2):
        (log := ShardedLog(spark, str(tmp_path))).append(records, batch=Batch("w", 0))
        assert collect_seqs(log.read()) == list(range(6))


def test_trim_removes_expired_records_without_rewriting_other_periods(
    spark, records, tmp_path
):
    log = ShardedLog(spark, str(tmp_path), DAY)
    log.append(records)
    unexpired_files = log.read(at(days=1)).inputFiles()
    unexpired_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if f"file://{path}" in unexpired_files
    }

    assert collect_sorted_rows(trim_log(log, WEEK_LATER)) == [("s", 0, 1), ("s", 1, 1)]
    assert collect_sorted_rows(log.read()) == collect_sorted_rows(
        records.filter("seq >= 2")
    )
    mtimes_after_trim = get_file_mtimes(tmp_path)
    assert (
        collect_seqs(spark.read.parquet(*map(str, mtimes_after_trim))) == [2, 3, 4, 5]
        and len(unexpired_mtimes) == 2
    )
    assert (
        unexpired_mtimes.items() <= mtimes_after_trim.items()
        and list_expired_folders(log) == []
    )

    assert (
        trim_log(log, WEEK_LATER).isEmpty()
        and trim_log(log, NOON).isEmpty()
        and get_file_mtimes(tmp_path) == mtimes_after_trim
    )
    assert collect_sorted_rows(trim_log(log, WEEK_LATER + timedelta(hours=1))) == [
        ("s", 0, 1)
    ]
    assert (
        collect_seqs(spark.read.parquet(*map(str, get_file_mtimes(tmp_path))))
        == collect_seqs(log.read())
        == [3, 4, 5]
    )


def test_rerun_recovers_from_interrupted_trim_and_lists_expired_slices_from_earlier_runs(
    spark, records, tmp_path, monkeypatch
):
    ShardedLog(spark, str(tmp_path), DAY).append(records)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", stop)
        trim_log(ShardedLog(spark, str(tmp_path)), WEEK_LATER)
    log = ShardedLog(spark, str(tmp_path))
    assert collect_seqs(log.read()) == list(range(6))

    trim_log(log, WEEK_LATER)
    assert collect_seqs(log.read()) == [2, 3, 4, 5]
    expired_slices = [path for path in list_expired_folders(log) if "/slice=" in path]
    assert [collect_seqs(spark.read.parquet(path)) for path in expired_slices] == [
        [0],
        [1, 2, 3],
    ]


def test_replay_prunes_periods_and_raises_on_expired_range(spark, records, tmp_path):
    log = ShardedLog(spark, str(tmp_path), DAY)
    log.append(records)
    trim_log(log, WEEK_LATER)
    replayed_df = replay_log(log, "s", at(days=1), at(days=9))
    assert collect_seqs(replayed_df) == [4] and len(replayed_df.inputFiles()) == 1
    assert collect_seqs(replay_log(log, "s", NOON, at(hours=5))) == [2]
    with pytest.raises(RecordsExpiredError, match="before 2025-05-10T12:00"):
        replay_log(log, "s", at(microseconds=-1), at(days=9))
