"""Tests that AQE splits skewed joins when a third of the rows share a key and broadcast is off."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, when

from meterlake.llm import decontamination, mixing, simhash, warc
from meterlake.operators import matching
from meterlake.sources.scratch import written
from tests.llm.corpus import generate_text, create_texts_df
from tests.test_physical_plans import explain_plan

HOT_KEY_TEXT = generate_text("in a third of the rows", 30)


@pytest.fixture
def docs(spark, monkeypatch):
    monkeypatch.setattr(matching, "MAX_BROADCAST_ROWS", -1)
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.advisoryPartitionSizeInBytes": 1000,
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "adaptive.skewJoin.skewedPartitionFactor": 1.2,
    }.items():
        session.conf.set(f"spark.sql.{name}", str(value))
    text = when(col("id") % 3 == 0, HOT_KEY_TEXT).otherwise(col("id").cast("string"))
    return (
        session.range(6000, numPartitions=6).select("id", text).toDF("doc_id", "text")
    )


def has_skew_join(df):
    df.collect()
    return "skew=true" in explain_plan(df)


def record_stored_steps(module, monkeypatch):
    """Capture materialized DataFrames by label, writing each to multiple files as at scale."""
    steps = {}

    def record_step(df, label):
        steps[label] = df
        return written(df.repartition(6), label)

    monkeypatch.setattr(module, "written", record_step)
    return steps


def test_near_duplicate_grouping_uses_skew_join(docs):
    assert has_skew_join(simhash.find_near_duplicate_groups(docs))


def test_benchmark_matching_uses_skew_join(docs):
    benchmark = create_texts_df(docs.sparkSession, [(1, HOT_KEY_TEXT)], "item_id")
    assert has_skew_join(decontamination.find_overlaps(docs, benchmark))


def test_leaf_budget_lookup_uses_skew_join(docs, monkeypatch):
    steps = record_stored_steps(mixing, monkeypatch)
    source = when(col("text") == HOT_KEY_TEXT, 0).otherwise(col("doc_id") % 100)
    mixing.build_mixture(docs, [mixing.MixtureLevel(source)], lit(5))
    assert has_skew_join(steps["last-ranges"])


def test_warc_revisit_lookup_uses_skew_join(docs, monkeypatch, tmp_path):
    steps = record_stored_steps(warc, monkeypatch)
    columns = {"id_col": "doc_id", "url_col": "doc_id", "payload_col": "text"}
    warc.write_pages(docs, str(tmp_path / "archives"), **columns)
    assert has_skew_join(steps["revisits"])
