"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Extra columns are passed through, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=URI corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from meterlake.llm import decontamination, language, pii, simhash, starter_examples
from meterlake.llm.queries import build_training_mixture
from meterlake.session import build_session
from meterlake.sources.scratch import written
from meterlake.sources.tables import read_as_published


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Learn the languages from the documents' labels, and drop texts that are clearly in none.

    Null texts and those without a letter go. A missing label is filled in, and repeats stay.
    """
    return language.filter_by_language(docs, language.fit(docs), fill_col="lang")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Null and empty texts form a single cluster. Identical rows are also deduplicated.
    """
    return simhash.drop_near_duplicates(docs, radius=2, shingle_words=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_as_published(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    No rows are dropped, and null texts remain null.
    """
    model = pii.fit(starter_examples.personal_data(spark))
    return pii.redact(docs, model).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mixture, with one row per document for each epoch that includes it.

    Texts without words are dropped. A null language or source is treated like any other value.
    """
    return build_training_mixture(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the scratch directory."""
    docs = read_as_published(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Prepare a training mixture from raw documents."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mixture")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
