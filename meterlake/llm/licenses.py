"""License detection by Dice similarity of word bigrams, using only built-in Spark functions.

A license may span a whole document or a single sentence, so the full text, its paragraphs, lines
and sentences are each compared with the templates, as is every run of consecutive lines and
sentences. The scan is a single expression and requires no shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from meterlake.llm.columns import let, span, with_column_evaluated_once
from meterlake.llm.license_templates import TEMPLATES

# Templates are embedded in the query plan, so their total size is capped.
MAX_TEMPLATE_CHARACTERS = 2_000_000

# Delimiters for paragraphs, lines, sentences that may span lines, and sentences within a line.
_SPLIT_PATTERNS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?]\s", r"[.!?]\s|\n")
_SPELLINGS = {"licenc": "licens", "https:": "http:"}
_FLOAT_TOLERANCE = 1e-9

# Each run holds its first word index, distinct bigram count and overlap with each template.
_RUNS_SCHEMA = "array<struct<start: int, size: int, shared: array<int>>>"
_RUN_MATCHES_SCHEMA = (
    "array<struct<loss: double, license: string, dice: double, shared: int, "
    "template: int, start: int>>"
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Annotate every row, including duplicates, with licenses matching ``templates`` (name, text).

    Each part of the text matches its most similar template if their Dice coefficient is at least
    ``threshold``, with ties broken by name. Runs of lines and sentences match the same way, unless
    contained in a match that scores at least as high, because a fragment of one license often
    resembles another. Only the best run per template is kept. Adds or replaces these columns:

    - ``licenses``: distinct licenses with their ``dice`` scores, by descending shared bigram count;
    - ``license`` and ``dice``: the top match, or null.

    Long texts are not truncated. Null texts and texts with fewer than two words match no license.
    Empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    _check_size(sum(len(text or "") for _, text in templates))
    catalog, prefilter_bigrams = _build_template_catalog(
        docs.sparkSession, templates, threshold
    )

    text = col(text_col).cast("string")
    parts = array_distinct(
        concat(array(text), *(split(text, pattern) for pattern in _SPLIT_PATTERNS))
    )

    def match_part(bigram_set: Column) -> Column:
        return when(
            arrays_overlap(bigram_set, prefilter_bigrams),
            _find_best_match(bigram_set, catalog),
        )

    best_matches = transform(
        parts, lambda part: let(array_distinct(bigrams(part)), match_part)
    )
    matches = F.filter(
        best_matches, lambda match: match["dice"] >= threshold - _FLOAT_TOLERANCE
    )

    def match_document(doc_bigrams: Column) -> Column:
        run_matches = _find_run_matches(text, doc_bigrams, catalog, threshold)
        return when(
            arrays_overlap(doc_bigrams, prefilter_bigrams),
            _deduplicate_licenses(concat(matches, run_matches)),
        )

    licenses = let(bigrams(text), match_document)
    top_match = get("licenses", 0)
    annotated_df = with_column_evaluated_once(
        docs, "licenses", coalesce(licenses, array())
    )
    return annotated_df.withColumns(
        {"license": top_match["license"], "dice": top_match["dice"]}
    )


def read_templates(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Load the ``NAME.txt`` files in ``folder``, such as the SPDX license list, as templates."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(folder)
    )
    _check_size(files_df.agg(F.sum("length")).first()[0] or 0)
    name = regexp_extract("path", r"([^/]+)\.txt$", 1)
    return sorted(
        map(tuple, files_df.select(name, col("content").cast("string")).collect())
    )


def bigrams(text: Column) -> Column:
    """Return word bigrams, ignoring case, punctuation and British spelling."""

    def pair_adjacent(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return transform(
            next_words, lambda word, i: concat_ws(" ", get(words, i), word)
        )

    return let(_tokenize(text), pair_adjacent)


def _tokenize(text: Column) -> Column:
    text = lower(text)
    for variant, canonical in _SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_extract_all(text, lit(r"\p{L}++|\p{N}++"), 0)


def _check_size(num_chars: int) -> None:
    if num_chars > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates have over {MAX_TEMPLATE_CHARACTERS} characters"
        )


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[tuple[str, str]], threshold: float
) -> tuple[Column, Column]:
    """Return the template bigram sets with their size bounds, and the bigrams for prefiltering.

    To reach Dice t against a template of n bigrams, a set must have between n t / (2 - t) and
    n (2 - t) / t elements, and share at least the lower bound. Every match therefore contains at
    least one of the template's longest bigrams.
    """
    records = [
        {"license": name, "text": text} for name, text in templates if name and text
    ]
    template_rows = inline(
        _nested_literal(records, "array<struct<license: string, text: string>>")
    )
    bigram_set = array_distinct(bigrams(col("text")))
    ratio = threshold / (2 - threshold)
    entries = []
    prefilter_bigrams = set()
    for name, template_bigrams in (
        spark.range(0, 1, 1, 1)
        .select(template_rows)
        .select("license", bigram_set)
        .collect()
    ):
        min_size = max(1, math.ceil(len(template_bigrams) * ratio - _FLOAT_TOLERANCE))
        max_size = math.floor(len(template_bigrams) / ratio + _FLOAT_TOLERANCE)
        entries.append(
            {
                "license": name,
                "bigrams": template_bigrams,
                "fewest": min_size,
                "most": max_size,
            }
        )
        prefilter_bigrams.update(sorted(template_bigrams, key=len)[min_size - 1 :])
    entry_schema = "license: string, bigrams: array<string>, fewest: long, most: long"
    return _nested_literal(entries, f"array<struct<{entry_schema}>>"), _nested_literal(
        sorted(prefilter_bigrams), "array<string>"
    )


def _nested_literal(value: list, data_type: str) -> Column:
    """Build a nested literal with one JVM call instead of one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def _find_best_match(bigram_set: Column, catalog: Column) -> Column:
    """Return the best match among templates whose size bounds allow ``bigram_set``, or null."""

    def score_template(template: Column) -> Column:
        overlap = F.size(array_intersect(bigram_set, template["bigrams"]))
        return let(
            overlap, lambda count: _score_match(template, F.size(bigram_set), count)
        )

    candidates = F.filter(
        catalog,
        lambda entry: F.size(bigram_set).between(entry["fewest"], entry["most"]),
    )
    return array_min(transform(candidates, score_template))


def _score_match(
    template: Column, size: Column, overlap: Column, /, **extra_fields: Column
) -> Column:
    """Score a set of ``size`` bigrams against ``template``. The best match sorts first."""
    dice = 2 * overlap / (size + F.size(template["bigrams"]))
    return _named_struct(
        loss=-dice,
        license=template["license"],
        dice=dice,
        shared=overlap,
        **extra_fields,
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _find_run_matches(
    text: Column, doc_bigrams: Column, catalog: Column, threshold: float
) -> Column:
    """Find the best-matching run of lines and sentences in ``text`` for each template."""

    def filter_templates(known_bigrams: Column) -> Column:
        return F.filter(
            catalog,
            lambda entry: F.size(array_intersect(entry["bigrams"], known_bigrams))
            >= entry["fewest"],
        )

    def match_runs(templates: Column) -> Column:
        segments = _split_segments(text, _index_bigrams(doc_bigrams, templates))
        matches = transform(
            _scan_segments(segments, templates, threshold),
            lambda match: match.dropFields("template", "start"),
        )
        return when(F.size(templates) > 0, matches).otherwise(array())

    known_bigrams = array_intersect(
        doc_bigrams, array_distinct(flatten(catalog["bigrams"]))
    )
    return let(let(known_bigrams, filter_templates), match_runs)


def _index_bigrams(doc_bigrams: Column, templates: Column) -> Column:
    """Index every bigram occurrence in the document.

    ``at`` is its position, ``before`` is the position of its previous occurrence or -1, and
    ``held`` flags the templates that contain it.
    """

    def link_occurrences(sorted_bigrams: Column, known_bigrams: Column) -> Column:
        def build_occurrence(entry: Column, i: Column) -> Column:
            bigram = entry["pair"]
            previous = get(sorted_bigrams, i - 1)
            template_flags = transform(
                templates,
                lambda template: array_contains(template["bigrams"], bigram).cast(
                    "int"
                ),
            )
            return _named_struct(
                at=entry["at"],
                before=when(previous["pair"] == bigram, previous["at"]).otherwise(-1),
                held=when(array_contains(known_bigrams, bigram), template_flags),
            )

        return sort_array(transform(sorted_bigrams, build_occurrence))

    by_bigram = sort_array(
        transform(doc_bigrams, lambda bigram, i: _named_struct(pair=bigram, at=i))
    )
    shared_bigrams = array_intersect(doc_bigrams, flatten(templates["bigrams"]))
    return let(
        by_bigram,
        lambda ordered: let(
            shared_bigrams, lambda known: link_occurrences(ordered, known)
        ),
    )


def _split_segments(text: Column, occurrences: Column) -> Column:
    """Split on line and sentence breaks, giving each segment's start and ``occurrences``.

    The start is a word index. A bigram belongs to the segment in which it ends.
    """

    def build_spans(start_flags: Column) -> Column:
        starts = array_compact(
            transform(start_flags, lambda is_start, i: when(is_start, i))
        )
        ends = array_append(array_remove(starts, 0), F.size(start_flags))
        return zip_with(starts, ends, span)

    def build_segment(word_span: Column, entries: Column) -> Column:
        slice_start = greatest(word_span["start"], lit(1))
        return _named_struct(
            start=word_span["start"],
            pairs=F.slice(entries, slice_start, word_span["end"] - slice_start),
        )

    def flag_first_word(part: Column) -> Column:
        return transform(_tokenize(part), lambda _, i: i == 0)

    spans = let(
        flatten(transform(split(text, _SPLIT_PATTERNS[-1]), flag_first_word)),
        build_spans,
    )
    return let(
        occurrences,
        lambda entries: transform(
            spans, lambda word_span: build_segment(word_span, entries)
        ),
    )


def _scan_segments(segments: Column, templates: Column, threshold: float) -> Column:
    """Find each template's best run of ``segments`` in one pass, scoring at every segment end.

    A match stays pending while an open run could still contain it, and is finalized after that.
    """

    def match_run(run: Column) -> Column:
        def score_template(template: Column, i: Column) -> Column:
            return _score_match(
                template, run["size"], run["shared"][i], template=i, start=run["start"]
            )

        return array_min(transform(templates, score_template))

    def keep_best_per_template(matches: Column) -> Column:
        return _keep_first_per_key(sort_array(matches), "template")

    def update_state(state: Column, runs: Column, new_matches: Column) -> Column:
        def is_unsuppressed(match: Column) -> Column:
            def suppresses(other: Column) -> Column:
                return (other["start"] <= match["start"]) & (
                    other["dice"] >= match["dice"]
                )

            return ~exists(
                new_matches, lambda other: suppresses(other) & (other != match)
            )

        def is_in_open_run(match: Column) -> Column:
            return coalesce(match["start"] >= get(runs, 0)["start"], lit(False))

        finalized = F.filter(state["pending"], lambda match: ~is_in_open_run(match))
        unseen = F.filter(
            new_matches, lambda match: ~array_contains(state["pending"], match)
        )
        return _named_struct(
            runs=runs,
            pending=F.filter(
                concat(F.filter(state["pending"], is_in_open_run), unseen),
                is_unsuppressed,
            ),
            settled=keep_best_per_template(concat(state["settled"], finalized)),
        )

    def process_segment(state: Column, segment: Column) -> Column:
        def score_runs(runs: Column) -> Column:
            matches = transform(runs, match_run)
            qualifying = F.filter(
                matches, lambda match: match["dice"] >= threshold - _FLOAT_TOLERANCE
            )
            return let(
                keep_best_per_template(qualifying),
                lambda new_matches: update_state(state, runs, new_matches),
            )

        return let(_extend_runs(state["runs"], segment, templates), score_runs)

    no_matches = _nested_literal([], _RUN_MATCHES_SCHEMA)
    initial_state = _named_struct(
        runs=_nested_literal([], _RUNS_SCHEMA), pending=no_matches, settled=no_matches
    )
    return aggregate(
        segments,
        initial_state,
        process_segment,
        lambda state: keep_best_per_template(
            concat(state["settled"], state["pending"])
        ),
    )


def _extend_runs(runs: Column, segment: Column, templates: Column) -> Column:
    """Extend ``runs`` with ``segment``, start a new run there, and prune runs that cannot match.

    A run is pruned once its non-matching bigrams would exceed every template's size bound, even
    with full overlap. Among runs with the same bigram set only the shortest is kept, so duplicate
    lines don't grow the state.
    """

    def extend_run(run: Column) -> Column:
        def is_new(occurrence: Column) -> Column:
            return (occurrence["before"] < run["start"]) & (
                occurrence["at"] >= run["start"]
            )

        def update_counts(new_bigrams: Column) -> Column:
            overlaps = aggregate(
                array_compact(new_bigrams["held"]),
                run["shared"],
                lambda counts, flags: zip_with(
                    counts, flags, lambda count, flag: count + flag
                ),
            )
            return _named_struct(
                start=run["start"],
                size=run["size"] + F.size(new_bigrams),
                shared=overlaps,
            )

        return let(F.filter(segment["pairs"], is_new), update_counts)

    def prune_runs(extended_runs: Column) -> Column:
        def should_keep(run: Column, i: Column) -> Column:
            size_limits = zip_with(
                templates,
                run["shared"],
                lambda template, n: template["most"] - F.size(template["bigrams"]) + n,
            )
            is_duplicate = run["size"].eqNullSafe(get(extended_runs, i + 1)["size"])
            return ~is_duplicate & (run["size"] <= array_max(size_limits))

        return F.filter(extended_runs, should_keep)

    zero_counts = array_repeat(lit(0), F.size(templates))
    new_run = _named_struct(start=segment["start"], size=lit(0), shared=zero_counts)
    return let(transform(concat(runs, array(new_run)), extend_run), prune_runs)


def _deduplicate_licenses(matches: Column) -> Column:
    def add_sort_key(match: Column) -> Column:
        result = struct(match["license"].alias("license"), match["dice"].alias("dice"))
        return struct(-match["shared"], -match["dice"], result.alias("found"))

    return _keep_first_per_key(
        sort_array(transform(matches, add_sort_key))["found"], "license"
    )


def _keep_first_per_key(matches: Column, key_field: str) -> Column:
    """Deduplicate ``matches`` by ``key_field``, keeping the first occurrence."""

    def deduplicate(entries: Column) -> Column:
        keys = entries[key_field]
        return transform(
            array_distinct(keys), lambda key: entries[array_position(keys, key) - 1]
        )

    return let(matches, deduplicate)
