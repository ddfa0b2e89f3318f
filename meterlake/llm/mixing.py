"""Weighted data mixing over a hierarchy such as domain, language and source.

A node's token budget is split among its children by weight. A child that can't fill its share is
capped at its capacity and the shortfall is redistributed to its siblings; only what they can't
cover moves to the parent's siblings. Each leaf then samples its documents in a new seeded order
for every epoch until its budget is exhausted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    element_at,
    explode,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from meterlake.llm.columns import unique_column_name, with_column_evaluated_once
from meterlake.operators.matching import broadcast_if_small
from meterlake.sources.scratch import written

# Weights are scaled to integers of up to this many digits so that token budgets sum exactly.
_WEIGHT_DIGITS = 9
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


@dataclass(frozen=True)
class MixtureLevel:
    """One hierarchy level: the ``value`` column naming a document's node, and the node weights.

    Weights are relative among siblings. They are looked up by node path, such as ``books/de``,
    then by node name; null and unlisted names use ``default``. Nodes with weight 0 are never
    sampled.
    """

    value: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("Weights must be finite and not negative")

    def weight_of(self, path: Column) -> Column:
        max_weight = max((self.default, *self.weights.values())) or 1
        scale = 10.0 ** (_WEIGHT_DIGITS - math.ceil(math.log10(max_weight)))

        def quantize(weight: float) -> int:
            return max(round(weight * scale), int(weight > 0))

        names = lit(list(self.weights)).cast("array<string>")
        values = lit([quantize(weight) for weight in self.weights.values()]).cast(
            "array<int>"
        )
        weight_map = map_from_arrays(names, values)
        keys = array_join(path, "/", ""), element_at(path, -1)
        lookups = [try_element_at(weight_map, key) for key in keys]
        return coalesce(*lookups, lit(quantize(self.default))).cast(_EXACT_DECIMAL_TYPE)


def build_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    tokens: Column,
    budget: int | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Sample a mixture from ``docs``, returning each row once per epoch in which it is selected.

    The target is ``budget`` tokens, defaulting to ``budget_share`` times the total in ``docs``. The
    result falls short only if ``max_epochs`` full passes can't reach it. Adds or replaces ``epoch``
    (zero-based), ``n_tokens``, ``tokens_taken`` and ``draw``, the row's sort key within its epoch.
    ``tokens_taken`` is less than ``n_tokens`` only for the document at a leaf's cutoff; the text
    itself is not truncated.

    A null name is treated as a regular node. Rows with null or non-positive ``tokens`` are dropped.
    Rows with the same sort key, such as duplicates, are selected together and split the remaining
    budget, rounded up. Empty input returns an empty DataFrame. Full documents are never sorted.
    """
    path = array(*(_to_column(level.value).cast("string") for level in levels))
    token_count = tokens.cast("long")
    token_counts_df = docs.select(
        path.alias("path"), col(id_col).alias("id"), token_count.alias("tokens")
    )
    token_counts_df = written(token_counts_df, "token-counts").filter(col("tokens") > 0)
    supply_aggs = F.sum("tokens").alias("available"), count("*").alias("rows")
    supply_df = written(token_counts_df.groupBy("path").agg(*supply_aggs), "supply")
    num_leaves, total_tokens = supply_df.agg(count("*"), F.sum("available")).first()
    if budget is None:
        budget = int(budget_share * (total_tokens or 0))
    budgets_df = written(
        allocate_leaf_budgets(supply_df, levels, budget, max_epochs), "budgets"
    )
    cutoffs_df = written(
        _find_budget_cutoffs(token_counts_df, budgets_df, num_leaves, seed), "stops"
    )

    cutoff_col, count_col, epoch_col = (
        unique_column_name(docs, name) for name in ("leaf", "count", "reading")
    )
    cutoffs_df = broadcast_if_small(
        cutoffs_df.select(struct("*").alias(cutoff_col)), num_leaves * len(levels)
    )
    cutoff = col(cutoff_col)
    sampling_key = _sampling_key(seed, col(epoch_col), col(id_col), col(count_col))
    is_before_cutoff = (col(epoch_col) < cutoff["epoch"]) | (
        sampling_key < cutoff["draw"]
    )
    output_columns = {
        "epoch": col(epoch_col),
        "n_tokens": col(count_col),
        "tokens_taken": when(is_before_cutoff, col(count_col)).otherwise(
            cutoff["tokens"]
        ),
        "draw": sampling_key,
    }
    return (
        with_column_evaluated_once(docs, count_col, token_count)
        .filter(col(count_col) > 0)
        .join(cutoffs_df, path == cutoff["leaf"])
        .withColumn(epoch_col, explode(sequence(lit(0), cutoff["epoch"])))
        .filter(is_before_cutoff | (sampling_key == cutoff["draw"]))
        .withColumns(output_columns)
        .drop(cutoff_col, count_col, epoch_col)
    )


def allocate_leaf_budgets(
    supply_df: DataFrame, levels: Sequence[MixtureLevel], budget: int, max_epochs: int
) -> DataFrame:
    """Allocate ``budget`` across the leaves in ``supply_df`` (``path``, ``available`` tokens)."""
    if not levels or budget < 0 or max_epochs < 1:
        raise ValueError(
            "A mixture needs a level, a budget of 0 or more, and at least one epoch"
        )
    node_paths = [F.slice("path", 1, depth + 1) for depth in range(len(levels))]
    weights = [
        level.weight_of(node_path) for level, node_path in zip(levels, node_paths)
    ]
    eligible_df = supply_df.filter(array_min(array(*weights)) > 0)

    budgets_df = None
    for depth, level in enumerate(levels):
        children_df = (
            eligible_df.groupBy(node_paths[depth].alias("node"))
            .agg(
                (F.sum("available").cast(_EXACT_DECIMAL_TYPE) * max_epochs).alias(
                    "capacity"
                )
            )
            .withColumn("parent", F.slice("node", 1, depth))
            .withColumn("weight", level.weight_of(col("node")))
        )
        if budgets_df is None:
            budgets_df = _allocate_sibling_budgets(
                children_df.withColumn("shared", lit(budget))
            )
        else:
            budgets_df = _allocate_sibling_budgets(
                children_df.join(budgets_df.toDF("parent", "shared"), "parent")
            )
    return supply_df.join(budgets_df.toDF("path", "budget"), "path", "left").fillna(
        0, ["budget"]
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _sampling_key(seed: int, epoch: Column, doc_id: Column, tokens: Column) -> Column:
    """Return a document's sort key within an epoch, uniformly distributed over [0, 2^63)."""
    return shiftrightunsigned(xxhash64(lit(seed), epoch, doc_id, tokens), 1)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _allocate_sibling_budgets(children_df: DataFrame) -> DataFrame:
    """Split the ``shared`` budget among siblings by ``weight``, capping each at its ``capacity``.

    Siblings are processed in ascending order of capacity per unit of weight. A sibling is exhausted
    if its share of the remaining budget would exceed its capacity.
    """
    sibling_window = Window.partitionBy("parent")
    running_window = sibling_window.orderBy(
        col("capacity").cast("double") / col("weight"), "node"
    )
    capacity = col("capacity")
    weight = col("weight")

    remaining_tokens = col("shared") - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(sibling_window) - F.sum(weight).over(running_window) + weight
    )
    flagged_df = children_df.withColumn(
        "exhausted", capacity * remaining_weight <= remaining_tokens * weight
    )

    uncapped_budget = col("shared") - F.sum(
        when(col("exhausted"), capacity).otherwise(0)
    ).over(sibling_window)
    uncapped_weight = F.sum(when(~col("exhausted"), weight))
    # Round the running total rather than each share so that no tokens are lost.
    share_end = _integer_divide(
        uncapped_budget * uncapped_weight.over(running_window),
        uncapped_weight.over(sibling_window),
    )
    share_start = _integer_divide(
        uncapped_budget * (uncapped_weight.over(running_window) - weight),
        uncapped_weight.over(sibling_window),
    )
    return flagged_df.select(
        "node",
        when(col("exhausted"), capacity.cast("long")).otherwise(
            share_end - share_start
        ),
    )


def _find_budget_cutoffs(
    token_counts_df: DataFrame, budgets_df: DataFrame, num_leaves: int, seed: int
) -> DataFrame:
    """Find each leaf's budget cutoff: its ``epoch``, its ``draw`` and the ``tokens`` taken there.

    For a leaf of n documents, the sampling keys are bucketed into about sqrt(n) ranges. Per-range
    totals identify the range containing the cutoff, and only that range is sorted, so no task
    sorts more than about sqrt(n) rows per leaf.
    """
    last_epoch = _integer_divide(col("budget") - 1, col("available"))
    plans_df = budgets_df.filter(col("budget") > 0).select(
        "path",
        last_epoch.cast("int").alias("epoch"),
        (col("budget") - last_epoch * col("available")).alias("due"),
        _integer_divide(lit(2**63 - 1), ceil(sqrt("rows"))).alias("range_width"),
    )
    # Group by a copy of the path from here on. Grouping by the join key would keep each leaf in
    # its join partition and prevent Spark from splitting a skewed one.
    plans_df = written(plans_df.withColumn("leaf", col("path")), "leaf-plans")
    keyed_df = (
        token_counts_df.join(broadcast_if_small(plans_df, num_leaves), "path")
        .withColumn("draw", _sampling_key(seed, col("epoch"), col("id"), col("tokens")))
        .withColumn("range", _integer_divide(col("draw"), col("range_width")))
    )
    cutoff_ranges_df = _find_cutoff_step(keyed_df, "range").select(
        "leaf", "range", "due"
    )
    cutoff_ranges_df = broadcast_if_small(
        written(cutoff_ranges_df, "last-ranges"), num_leaves
    )
    cutoffs_df = _find_cutoff_step(
        keyed_df.drop("due").join(cutoff_ranges_df, ["leaf", "range"]), "draw"
    )
    tokens_per_row = _integer_divide(col("due") + col("rows") - 1, col("rows"))
    return cutoffs_df.select("leaf", "epoch", "draw", tokens_per_row.alias("tokens"))


def _find_cutoff_step(keyed_df: DataFrame, step_col: str) -> DataFrame:
    """Find the ``step_col`` value at which each leaf's running token total reaches ``due``.

    In the result, ``due`` is the budget remaining at the start of that step.
    """
    totals_df = keyed_df.groupBy("leaf", "epoch", "due", step_col).agg(
        F.sum("tokens").alias("tokens"), count("*").alias("rows")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(step_col)
    ) - col("tokens")
    return totals_df.withColumn("due", col("due") - preceding_tokens).filter(
        col("due").between(1, col("tokens"))
    )
