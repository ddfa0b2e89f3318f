"""Queries that run each corpus operator with production settings on a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    substring_index,
    transform,
    when,
)

from meterlake.llm import (
    chunking,
    decontamination,
    language,
    licenses,
    mixing,
    pii,
    secret_scan,
    simhash,
    starter_examples,
    vector_search,
    warc,
)
from meterlake.llm.tokens import word_count
from meterlake.sources.scratch import new_scratch_path
from meterlake.sources.tables import read_as_published

# Training mixture settings. Sources not listed under a domain default to "web".
DOMAIN_SOURCES = {
    "news": ("src8", "src9", "src10", "src11"),
    "books": ("src12", "src13", "src14", "src15"),
    "encyclopedias": ("src16", "src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.40, "news": 0.15, "books": 0.25, "encyclopedias": 0.20}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02
BUDGET_SHARE = 0.8
MAX_EPOCHS = 2


def build_training_mixture(docs: DataFrame) -> DataFrame:
    """Mix ``docs`` by domain, language and source, weighting sources equally within a language."""
    levels = [
        mixing.MixtureLevel(_source_domain(), DOMAIN_WEIGHTS),
        mixing.MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        mixing.MixtureLevel("source"),
    ]
    tokens = word_count("text")
    return mixing.build_mixture(
        docs, levels, tokens, budget_share=BUDGET_SHARE, max_epochs=MAX_EPOCHS
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture manifest, with one row per document and epoch."""
    mixture = build_training_mixture(_read_documents(spark, data_dir))
    level_cols = _source_domain().alias("domain"), "lang", "source"
    return mixture.select(
        "doc_id", *level_cols, "epoch", "draw", "n_tokens", "tokens_taken"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding.

    Embeddings are quantized in steps of 1/64, and self-matches are excluded.
    """
    quantized = transform("embedding", lambda value: floor(value.cast("double") * 64))
    vectors = (
        read_as_published(spark, data_dir, "embeddings")
        .filter(vector_search.is_valid_vector(col("embedding")))
        .select(col("vec_id").cast("long"), quantized.alias("embedding"))
    )
    index = vector_search.build_index(vectors)
    return vector_search.top_k(
        index, vectors.filter("vec_id % 20 = 0"), k=20, skip_own_id=True
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_pages(read_as_published(spark, data_dir, "pages"), archive_dir)

    headers = col("headers")
    is_response = col("record_type") == "response"
    declared_size = col("http_headers")["content-length"].cast("long")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_records(spark, archive_dir).select(
        warc.extract_page_id(headers["warc-record-id"]).cast("long").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(declared_size)
        .alias("payload_bytes"),
        when(is_response, sha2("payload", 256))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        warc.extract_page_id(headers["warc-refers-to"]).cast("long").alias("refers_to"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and group, linking fingerprints within Hamming distance 2."""
    groups = simhash.find_near_duplicate_groups(
        _read_documents(spark, data_dir), radius=2, shingle_words=3
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    model = pii.fit(starter_examples.personal_data(spark))
    scanned_docs = pii.find(_read_documents(spark, data_dir), model)
    return _build_span_report(scanned_docs, col("personal_data"), pii.KINDS)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    scanned_docs = licenses.find_licenses(_read_documents(spark, data_dir))
    return scanned_docs.select("doc_id", "license", "dice", "licenses")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages from each document that already appeared earlier in the corpus."""
    deduplicated = chunking.deduplicate_passages(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "text", "removed_spans", "removed_bytes", "shared_bytes"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = _read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = language.fit(docs.filter(~col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    benchmark = read_as_published(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_overlaps(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credentials, using known formats and those learned from the corpus."""
    docs = _read_documents(spark, data_dir)
    examples = starter_examples.generate_credentials(spark).unionByName(
        secret_scan.extract_examples(docs)
    )
    scanned_docs = secret_scan.find(docs, secret_scan.fit(examples))
    return _build_span_report(scanned_docs, col("secrets"), secret_scan.KINDS)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_as_published(spark, data_dir, "documents")


def _source_domain() -> Column:
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return coalesce(*domain_cases, lit("web"))


def _build_span_report(
    docs: DataFrame, findings: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return counts and a digest of the regex matches, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(matches, lambda finding: finding["kind"] == kind)).cast(
            "long"
        )

    matches = F.filter(findings, lambda finding: finding["by_pattern"])
    return docs.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans(findings).alias("spans"),
    )
