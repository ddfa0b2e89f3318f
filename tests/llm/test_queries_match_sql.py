"""Tests that corpus queries expressible in SQL match their reference SQL exactly."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake.llm import queries
from meterlake.llm.__main__ import main
from meterlake.sqltext import read_sql
from tests.builders import INF, NAN
from tests.compare import assert_matches_sql
from tests.llm.corpus import generate_text


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    texts = [
        None,
        "",
        "two words",
        "é" * 50,
        "é" * 50,
        *[generate_text(seed % 4) for seed in range(9)],
    ]
    vectors = [
        [0.5, -0.01],
        None,
        [NAN, 1.0],
        [INF, 1.0],
        [None, 1.0],
        [0.0, 0.0],
        [-1.0, 2.0],
    ]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "benchmark": {"item_id": range(len(texts)), "text": texts[::-1]},
        "pages": {"page_id": range(len(texts)), "url": texts, "html": texts},
        "embeddings": {
            "vec_id": range(12 * len(vectors)),
            "embedding": pa.array(vectors * 12, pa.list_(pa.float32())),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_corpus_dir"])
@pytest.mark.parametrize(
    "query",
    [queries.nearest_vectors, queries.archived_pages, queries.benchmark_overlaps],
)
def test_query_matches_reference_sql(spark, request, folder, query):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        query(spark, data_dir), data_dir, read_sql("meterlake.llm", query.__name__)
    )


def test_query_runs_from_cli(spark, odd_corpus_dir, tmp_path):
    main(
        ["archived_pages", "--data", odd_corpus_dir, "--output", str(tmp_path / "out")]
    )
    reference_sql = read_sql("meterlake.llm", "archived_pages")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), odd_corpus_dir, reference_sql
    )
