"""Tests for CLI commands, invoked as a scheduler would call them."""

from __future__ import annotations

import logging
import shutil
import uuid

import pyarrow.parquet as pq
import pytest

from meterlake.cli import main
from meterlake.cli.arguments import NEEDS_ATTENTION, OK, REFUSED
from meterlake.cli.menu import QUERIES, REPORTS
from tests.builders import FEBRUARY, JANUARY, publish, raw_table, trip
from tests.compare import assert_rows_equal, select


class CliEnvironment:
    """A test lake and source feed folder, with the lake's CLI options stored in an arguments file."""

    def __init__(self, folder):
        self.folder = folder
        self.data_set = f"fleet_{uuid.uuid4().hex}"
        self.feed = ("--feed-folder", str(folder / "published"))
        arguments = ["--lake", str(folder / "lake"), "--data-set", self.data_set]
        (folder / "lake.args").write_text("\n".join(arguments))

    def publish(self, month, *rows):
        return publish(self.folder / "published", month, raw_table(rows))

    def run(self, *arguments):
        return main([*arguments, f"@{self.folder / 'lake.args'}"])

    def rows(self, *arguments, status=OK):
        output_path = self.folder / uuid.uuid4().hex
        assert self.run(*arguments, "--output", str(output_path)) == status
        return pq.read_table(output_path).to_pylist()


@pytest.fixture
def site(spark, tmp_path):
    yield CliEnvironment(tmp_path)
    logging.getLogger("meterlake").setLevel(logging.NOTSET)


def test_loads_month_task_by_task(spark, site, capsys):
    site.publish(FEBRUARY, trip(), trip(total_amount=0.0))
    assert site.run("land", "2024-02", *site.feed) == OK
    for task in ("build-silver", "check", "build-gold"):
        assert site.run(task, "2024-02") == OK
    assert "1 of 2 rows pass" in capsys.readouterr().out
    assert site.run("refresh-catalog") == OK
    assert spark.table(f"{site.data_set}_lake.gold_daily_summary").count() == 1

    assert site.run("load-warehouse", "2024-02", "--table", "daily_summary") == OK
    (partial_load,) = site.rows("reconcile", status=NEEDS_ATTENTION)
    assert (partial_load["daily_trips"], partial_load["hourly_trips"]) == (1, 0)
    assert site.run("reconcile", "--repair") == OK


def test_month_blocked_by_quality_gate_returns_needs_attention(site, capsys):
    site.publish(FEBRUARY, trip(seconds=None))
    assert (
        site.run("run-month", "2024-02", *site.feed, "--gate", "fail")
        == NEEDS_ATTENTION
    )
    assert "2024-02: WARNINGS, held back" in capsys.readouterr().out
    assert {"bronze", "warehouse"} <= {row["task"] for row in site.rows("history")}
    assert not any(row["is_alert"] for row in site.rows("alerts", "2024-02"))


def test_serve_merge_late_compact_and_withdraw_commands(site, odd_dir, capsys):
    site.publish(JANUARY, trip("2024-01-05 10:00:00"))
    site.publish(FEBRUARY, trip(), trip("2024-01-06 10:00:00"))
    request_results = site.rows(
        "serve", *site.feed, "--requests", f"{odd_dir}/run_requests.parquet"
    )
    assert [row["outcome"] for row in request_results].count("first_run") == 2
    assert site.run("merge-late") == OK
    assert "1 trips added, 1 months rebuilt" in capsys.readouterr().out
    file_counts = {
        (row["files_before"], row["files_after"]) for row in site.rows("compact")
    }
    assert file_counts == {(2, 1), (1, 1)}
    assert site.run("withdraw", "2024-02") == site.run("set-up-warehouse") == OK
    assert [row["daily_trips"] for row in site.rows("reconcile")] == [2]


def test_verify_flags_source_file_changed_after_landing(site):
    site.publish(FEBRUARY, trip())
    site.run("land", "2024-02", *site.feed)
    assert site.run("verify", *site.feed) == OK
    site.publish(FEBRUARY, trip(tip_amount=1.51))
    assert site.run("verify", *site.feed) == NEEDS_ATTENTION


def test_rejects_missing_input_and_invalid_arguments(site, capsys):
    assert site.run("run-month", "2024-02", *site.feed) == REFUSED
    assert "No file has been published for 2024-02" in capsys.readouterr().err
    assert site.run("check", "2024-02") == REFUSED
    with pytest.raises(SystemExit, match=str(REFUSED)):
        site.run("run-month", "2024-13", *site.feed)
    with pytest.raises(SystemExit, match=str(REFUSED)):
        site.run("stream", "closed-windows", "--inbox=feed", "--max-batch-bytes=1000")
    assert not (site.folder / "lake").exists()


def test_check_table_validates_arbitrary_table(site):
    command = ["check-table", str(site.publish(FEBRUARY, trip())), "--layer", "Bronze"]
    assert main(command) == OK
    assert main([*command, "--column", "meter_note"]) == NEEDS_ATTENTION
    assert main([*command, "--rule", "tip_amount > 2"]) == NEEDS_ATTENTION


def test_report_includes_streamed_trips_for_selected_months(site):
    inbox = site.folder / "inbox"
    inbox.mkdir()
    pq.write_table(
        raw_table([trip(), trip("2024-01-05 10:00:00")]), inbox / "first.parquet"
    )
    assert site.run("stream", "silver", "--inbox", str(inbox)) == OK
    (peak_hour,) = site.rows("report", "busiest-hours", "--first", "2024-02")
    assert (peak_hour["pickup_month"], peak_hour["total_trips"]) == (2, 1)


@pytest.mark.parametrize("order", [1, -1])
def test_streams_revisions_from_inboxes_with_different_schemas(
    spark, site, small_dir, order
):
    names = ["raw_trips", "reissued_trips"][::order]
    for name in names:
        (site.folder / name).mkdir()
    for name, inbox_names in zip(names, (names, names[::-1]), strict=True):
        shutil.copy(f"{small_dir}/{name}.parquet", site.folder / name)
        inbox_args = [f"--inbox={site.folder / inbox}" for inbox in inbox_names]
        assert (
            site.run("stream", "revisions", *inbox_args, "--state-partitions=3") == OK
        )
    summary_df = spark.table(f"{site.data_set}_warehouse.live_daily_summary")
    expected = select(small_dir, "SELECT count(*) FROM current_trips")
    assert_rows_equal(summary_df.groupBy().sum("total_trips"), expected)


def test_history_recovery_matching_and_star_schema_commands(spark, site, odd_dir):
    records_path = site.publish(
        FEBRUARY, trip(), trip("2024-02-05 10:00:00", passenger_count=0.0)
    )
    site.run("backfill", *site.feed, "--until", "silver")
    assert site.run("update-trip-history") == OK
    assert len(site.rows("trips-as-of", "2024-02", "--revision=1")) == 1
    assert site.rows("recover-rejected")[0]["recovered_trips"] == 1
    assert (
        site.rows("match-feed", "2024-02", f"--records={records_path}")[0][
            "matched_trips"
        ]
        == 1
    )
    assert site.run("load-star", f"--zones={odd_dir}/zones.parquet") == OK
    assert spark.table(f"{site.data_set}_warehouse.fact_trips").count() == 1


def test_all_reports_run_on_loaded_lake(site, odd_dir):
    site.publish(JANUARY, trip("2024-01-05 10:00:00"))
    site.publish(FEBRUARY, trip(fare_amount=99.0), *[trip()] * 20)
    site.run("backfill", *site.feed, "--until", "silver")
    zones_args = ("--zones", f"{odd_dir}/zones.parquet")
    assert [
        name for name in REPORTS if not site.rows("report", name, *zones_args)
    ] == []
    assert site.run("report", "busiest-routes") == REFUSED


def test_queries_are_listed_and_run_by_name(site, small_dir, capsys):
    assert main(["list"]) == OK
    assert {line.split()[1] for line in capsys.readouterr().out.splitlines()} >= set(
        QUERIES
    )
    assert main(["query", "gold_daily_summary", "--data", small_dir]) == OK
    assert "avg_passengers" in capsys.readouterr().out
