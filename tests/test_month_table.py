"""Tests for MonthTable writes: partition isolation, crash recovery and idempotency."""

from __future__ import annotations

import itertools
from functools import partial

import pytest
from pyspark.sql.functions import lit, raise_error, upper

from meterlake.sources.files import HadoopFileSystem
from meterlake.sources.month_table import MonthTable
from meterlake.sources.tables import create_local_df
from tests.builders import FEBRUARY, JANUARY, MARCH, to_local_path, parquet_files
from tests.compare import assert_rows_equal

EXISTING_ROWS = [(2024, 1, "january"), (2024, 2, "february"), (2024, 2, "february")]


class SimulatedCrash(BaseException):
    """Simulates a killed job by bypassing any cleanup in ``except Exception`` handlers."""


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, "y int, m int, note string")


@pytest.fixture
def table(spark, tmp_path, rows):
    column_types = {"y": "int", "m": "int", "note": "string"}
    month_table = MonthTable(spark, str(tmp_path / "table"), column_types, ("y", "m"))
    month_table.replace(rows(*EXISTING_ROWS), [JANUARY, FEBRUARY])
    return month_table


def test_replace_is_idempotent_and_preserves_other_partitions(table, rows):
    january_files = parquet_files(table.folder(JANUARY))
    for _ in range(2):
        table.replace(rows((2024, 2, "new"), (2024, 1, "stray")), [FEBRUARY])
    assert_rows_equal(table.read(), [EXISTING_ROWS[0], (2024, 2, "new")])
    assert parquet_files(table.folder(JANUARY)) == january_files


def test_emptied_partitions_support_schema_inference(spark, table, rows):
    table.replace(rows(), [JANUARY, FEBRUARY, MARCH])
    inferred_df = spark.read.parquet(table.path)
    assert (inferred_df.columns, inferred_df.count()) == (["note", "y", "m"], 0)
    assert table.months() == [JANUARY, FEBRUARY, MARCH]


def test_missing_partition_reads_as_empty_but_require_raises(table):
    assert table.read([MARCH]).dtypes == table.read().dtypes
    assert table.read([MARCH]).isEmpty()
    with pytest.raises(FileNotFoundError, match="2024-03"):
        table.require([FEBRUARY, MARCH])


def test_failed_write_preserves_existing_rows(table):
    failing_df = table.read().withColumn(
        "note", raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, [FEBRUARY])
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_append_once_is_idempotent_per_token(table, rows):
    for token in ("a", "a", "b"):
        table.append_once(rows((2024, 3, "march")), token)
    assert_rows_equal(table.read(), EXISTING_ROWS + [(2024, 3, "march")] * 2)


def test_retry_completes_append_interrupted_between_partitions(
    table, rows, monkeypatch
):
    new_rows = [(2024, 2, "more"), (2024, 3, "march")]
    original_move = HadoopFileSystem.move

    def crash_on_march(fs, source, target):
        if "m=3" in target:
            raise SimulatedCrash
        original_move(fs, source, target)

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(HadoopFileSystem, "move", crash_on_march)
        table.append_once(rows(*new_rows), "batch")
    assert_rows_equal(table.read(), EXISTING_ROWS + new_rows[:1])
    table.append_once(rows(*new_rows), "batch")
    assert_rows_equal(table.read(), EXISTING_ROWS + new_rows)


def shout(stored):
    march_df = stored.filter("m = 1").withColumn("m", lit(3))
    return stored.union(march_df).withColumn("note", upper("note"))


MONTHS = [JANUARY, FEBRUARY, MARCH]
UPPERCASE_ROWS = [
    (*row[:2], row[2].upper()) for row in [*EXISTING_ROWS, (2024, 3, "january")]
]


def fail_at_move(action, move_index, error_type, monkeypatch):
    original_move = HadoopFileSystem.move
    move_counter = itertools.count()

    def failing_move(*args):
        if next(move_counter) == move_index:
            raise error_type
        original_move(*args)

    with monkeypatch.context() as patched, pytest.raises(error_type):
        patched.setattr(HadoopFileSystem, "move", failing_move)
        action()


@pytest.mark.parametrize("move", range(7))
def test_rewrite_applies_exactly_once_after_failure_at_any_step(
    table, monkeypatch, move
):
    rewrite = partial(table.rewrite, MONTHS, shout, "batch")
    fail_at_move(rewrite, move, ConnectionError, monkeypatch)
    assert_rows_equal(table.read(), EXISTING_ROWS)
    fail_at_move(rewrite, move, SimulatedCrash, monkeypatch)
    for _ in range(2):
        rewrite()
    assert_rows_equal(table.read(), UPPERCASE_ROWS)


@pytest.mark.parametrize("move", range(6))
def test_interrupted_recovery_can_be_retried(table, monkeypatch, move):
    fail_at_move(partial(table.rewrite, MONTHS, shout), 6, SimulatedCrash, monkeypatch)
    fail_at_move(table.recover, move, SimulatedCrash, monkeypatch)
    table.recover()
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_rewrite_backs_up_original_files_without_copying(table):
    original_files = table.file_names(FEBRUARY)
    table.rewrite([FEBRUARY], shout, note=lambda _month, files: files)
    assert (
        sorted(file.name for file in to_local_path(table.path).glob("_*/**/*.parquet"))
        == original_files
    )
    assert (
        table.note(FEBRUARY) == table.file_names(FEBRUARY)
        and table.note(JANUARY) is None
    )


def test_stale_backup_does_not_overwrite_later_load(table, rows, monkeypatch):
    fail_at_move(partial(table.rewrite, MONTHS, shout), 4, SimulatedCrash, monkeypatch)
    table.replace(rows((2024, 1, "reloaded")), [JANUARY])
    table.recover()
    assert_rows_equal(table.read(), [(2024, 1, "reloaded"), *EXISTING_ROWS[1:]])


def test_replace_tolerates_stale_listing_from_concurrent_write_to_other_partition(
    table, rows, monkeypatch
):
    original_move = HadoopFileSystem.move
    original_data_files = HadoopFileSystem.data_files
    stale_listing = []

    def capture_listing_and_move(fs, source, target):
        stale_listing[:] = original_data_files(fs, f"{table.path}/_swapping")
        original_move(fs, source, target)

    with monkeypatch.context() as patched:
        patched.setattr(HadoopFileSystem, "move", capture_listing_and_move)
        table.rewrite([JANUARY], shout)

    def list_stale_files(fs, folder):
        return (
            iter(stale_listing)
            if folder.endswith("/_swapping")
            else original_data_files(fs, folder)
        )

    monkeypatch.setattr(HadoopFileSystem, "data_files", list_stale_files)
    table.replace(rows((2024, 2, "new")), [FEBRUARY])
    assert len(stale_listing) == 1
    assert_rows_equal(table.read(), [UPPERCASE_ROWS[0], (2024, 2, "new")])
