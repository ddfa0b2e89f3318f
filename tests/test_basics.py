"""Tests for month utilities, concurrent actions and the checkpoint folder."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from meterlake import Lake, Month
from meterlake.months import month_range
from meterlake.session import run_concurrently
from meterlake.sources.files import HadoopFileSystem
from meterlake.sources.scratch import get_checkpoint_folder
from tests.builders import FEBRUARY, JANUARY, MARCH


def test_month_range_crosses_year_boundary():
    assert month_range(Month.parse("2023-12"), FEBRUARY) == [
        (2023, 12),
        JANUARY,
        FEBRUARY,
    ]
    with pytest.raises(ValueError, match="before it starts"):
        month_range(FEBRUARY, JANUARY)


def test_is_within_supports_open_ended_ranges():
    assert FEBRUARY.is_within(None, None) and FEBRUARY.is_within(FEBRUARY, FEBRUARY)
    assert not FEBRUARY.is_within(MARCH, None) and not FEBRUARY.is_within(None, JANUARY)


@pytest.mark.parametrize("text", ["2024-00", "2024-13", "24-02", "2024-02-01", ""])
def test_parse_rejects_invalid_month(text):
    with pytest.raises(ValueError):
        Month.parse(text)


def test_failed_action_does_not_cancel_other_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_cluster_requires_configured_checkpoint_folder():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///work/"
    assert get_checkpoint_folder(cluster_session) == "hdfs:///work"


def test_temp_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "neighbour").touch()
    fs = HadoopFileSystem(spark)
    with pytest.raises(ConnectionError), fs.own_folder(str(tmp_path)) as folder:
        fs.write_text(f"{folder}/note", "gone soon")
        raise ConnectionError
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]


def test_lake_rejects_invalid_dataset_name(spark, tmp_path):
    with pytest.raises(ValueError, match="letters, digits"):
        Lake(spark, str(tmp_path), "../elsewhere")
