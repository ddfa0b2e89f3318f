"""Star schema with one fact row per clean trip and date, zone, vendor and payment dimensions.

Each surrogate key is the XXH64 hash of the natural key, which is collision-free for 64-bit integers.
Keys are therefore stable, and the facts' foreign keys can be computed without a dimension lookup.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    dayofweek,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    struct,
    when,
    xxhash64,
    year,
)

from meterlake.functions.times import month_index
from meterlake.months import Month
from meterlake.operators.cleaning import clean_trips
from meterlake.operators.matching import union_all
from meterlake.plans import warehouse
from meterlake.plans.landing import read_current_source
from meterlake.schemas import (
    DROPOFF_COL,
    DURATION_COL,
    PICKUP_COL,
    PICKUP_MONTH_COLUMNS,
    SILVER_TYPES,
)
from meterlake.session import run_concurrently
from meterlake.sources.lake import Lake
from meterlake.sources.metastore import ExternalTable
from meterlake.sources.partitioned import PartitionedTable
from meterlake.sources.scratch import checkpoint_eagerly

FACT_TABLE = "fact_trips"

# Labels for the payment_type codes.
PAYMENT_NAMES = {0: "unknown", 1: "card", 2: "cash", 3: "no charge", 4: "dispute"}

# Schema of each dimension, in order: surrogate key, natural key, descriptive attributes.
DIMENSIONS = {
    "dim_date": {
        "date_key": "bigint",
        "date": "date",
        **dict.fromkeys(("year", "month", "dayofweek"), "int"),
    },
    "dim_zone": {
        "zone_key": "bigint",
        "locationid": "bigint",
        **dict.fromkeys(("district", "zone_name", "service_area"), "string"),
    },
    "dim_vendor": {"vendor_key": "bigint", "vendorid": "bigint"},
    "dim_payment": {
        "payment_key": "bigint",
        "payment_type": "int",
        "payment_name": "string",
    },
}


class ForeignKey(NamedTuple):
    """A reference to a ``dimension``; ``member`` is the SQL expression for the numeric natural key."""

    dimension: str
    member: str


FOREIGN_KEYS = {
    "date_key": ForeignKey("dim_date", "bigint(unix_date(pickup_date))"),
    "vendor_key": ForeignKey("dim_vendor", "vendorid"),
    "payment_key": ForeignKey("dim_payment", "bigint(payment_type)"),
    "pickup_zone_key": ForeignKey("dim_zone", "pulocationid"),
    "dropoff_zone_key": ForeignKey("dim_zone", "dolocationid"),
}

_MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
_FACT_TYPES = {
    **dict.fromkeys(("trip_key", *FOREIGN_KEYS), "bigint"),
    **{
        name: SILVER_TYPES[name]
        for name in (
            PICKUP_COL,
            DROPOFF_COL,
            DURATION_COL,
            *_MEASURES,
            *PICKUP_MONTH_COLUMNS,
        )
    },
}

# A trip key packs the month index, the task's partition ID and the row index within that partition.
_TASK_BITS, _ROW_BITS = 20, 26


def load_star(lake: Lake, zones: DataFrame, months: Sequence[Month]) -> None:
    """Atomically overwrite the fact partitions for ``months`` from their current Bronze files.

    Dimensions are upserted first, so readers never see orphaned facts. Null and each ID missing
    from ``zones`` get their own dimension rows. Only one load may run at a time.
    """
    warehouse.ensure_tables(lake, {FACT_TABLE: _FACT_TYPES})
    trips = clean_trips(read_current_source(lake, months, {"payment_type": "int"}))
    natural_keys = {
        key: foreign_key.member for key, foreign_key in FOREIGN_KEYS.items()
    }
    members = checkpoint_eagerly(_distinct_dimension_values(trips, natural_keys))
    updates = [
        partial(_update_dimension, lake, name, members, zones) for name in DIMENSIONS
    ]
    run_concurrently(lake.spark, updates)

    surrogate_keys = {key: xxhash64(F.expr(expr)) for key, expr in natural_keys.items()}
    trips_with_id = trips.withColumn("number", monotonically_increasing_id())
    facts = trips_with_id.withColumns(
        {"trip_key": _trip_key(col("number")), **surrogate_keys}
    )
    warehouse.replace_months(lake, FACT_TABLE, facts, months)
    if violations := find_foreign_key_violations(lake, months).take(5):
        raise ValueError(
            f"Keys of facts that don't find exactly one member: {violations}"
        )


def clear_facts(lake: Lake, months: Sequence[Month]) -> None:
    """Delete the rows for ``months`` from the fact table, if it exists. Dimensions are unchanged."""
    if lake.files.exists(f"{lake.folder('warehouse')}/{FACT_TABLE}"):
        warehouse.ensure_tables(lake, {FACT_TABLE: _FACT_TYPES})
        warehouse.replace_months(
            lake, FACT_TABLE, warehouse.stored_table(lake, FACT_TABLE).read([]), months
        )


def find_foreign_key_violations(
    lake: Lake, months: Sequence[Month] | None = None
) -> DataFrame:
    """Return the foreign keys (``dimension``, ``value``) that don't match exactly one dimension row."""
    facts = warehouse.stored_table(lake, FACT_TABLE).read(months)
    dimension_keys = union_all(
        _dimension_table(lake, name)
        .read()
        .select(lit(name), key)
        .toDF("dimension", "value")
        for name, (key, *_) in DIMENSIONS.items()
    )
    unique_keys = (
        dimension_keys.groupBy("dimension", "value").count().filter("count = 1")
    )
    referenced_keys = _distinct_dimension_values(
        facts, {key: key for key in FOREIGN_KEYS}
    )
    return referenced_keys.join(unique_keys, ["dimension", "value"], "left_anti")


def read_star(lake: Lake) -> DataFrame:
    """Return the facts joined to their dimensions as struct columns (``date``, ``pickup_zone``, etc.)."""
    df = warehouse.read_warehouse(lake, FACT_TABLE)
    for key, foreign_key in FOREIGN_KEYS.items():
        dimension_df = lake.spark.table(
            f"{lake.warehouse_schema}.{foreign_key.dimension}"
        )
        lookup_df = dimension_df.select(dimension_df.columns[0], struct("*"))
        df = df.join(lookup_df.toDF(key, key.removesuffix("_key")), key)
    return df


def _distinct_dimension_values(
    df: DataFrame, key_exprs: Mapping[str, str]
) -> DataFrame:
    """Return the distinct (``dimension``, ``value``) pairs, given a SQL expression per foreign key."""
    pairs = ", ".join(
        f"'{FOREIGN_KEYS[key].dimension}', {expr}" for key, expr in key_exprs.items()
    )
    return df.selectExpr(
        f"stack({len(key_exprs)}, {pairs}) AS (dimension, value)"
    ).distinct()


def _dimension_table(lake: Lake, name: str) -> PartitionedTable:
    types = {**DIMENSIONS[name], "source_id": "bigint"}
    return PartitionedTable(lake.spark, f"{lake.folder('warehouse')}/{name}", types)


def _update_dimension(
    lake: Lake, name: str, members: DataFrame, zones: DataFrame
) -> None:
    """Insert new ``members`` into the dimension and refresh every row's attributes (SCD Type 1)."""
    key, id_column, *_ = DIMENSIONS[name]
    incoming_ids = members.filter(col("dimension") == name).select(
        col("value").alias("source_id")
    )

    def merge(existing_df: DataFrame) -> DataFrame:
        all_ids = incoming_ids.union(existing_df.select("source_id")).distinct()
        keyed_df = all_ids.withColumns(
            {key: xxhash64("source_id"), id_column: col("source_id")}
        )
        return _with_dimension_attributes(name, keyed_df, zones)

    dimension = _dimension_table(lake, name)
    dimension.rewrite([()], merge)
    table = ExternalTable(
        lake.spark, f"{lake.warehouse_schema}.{name}", dimension.folder(()), ()
    )
    table.create_if_missing(dimension.types)
    table.refresh()


def _with_dimension_attributes(
    name: str, members: DataFrame, zones: DataFrame
) -> DataFrame:
    if name == "dim_zone":
        return members.join(zones, "locationid", "left")
    if name == "dim_date":
        date = date_from_unix_date(col("source_id").cast("int"))
        date_parts = {
            "year": year(date),
            "month": F.month(date),
            "dayofweek": dayofweek(date),
        }
        return members.withColumns({"date": date, **date_parts})
    if name == "dim_payment":
        labels = (
            when(col("source_id") == code, label)
            for code, label in PAYMENT_NAMES.items()
        )
        return members.withColumn("payment_name", coalesce(*labels))
    return members


def _trip_key(monotonic_id: Column) -> Column:
    """Build a key that is unique across months and duplicate rows, and stable across task retries."""
    partition_id = shiftright(monotonic_id, 33)
    row_index = monotonic_id % 2**33
    month = month_index(*PICKUP_MONTH_COLUMNS).cast("bigint")
    key = (month * 2**_TASK_BITS + partition_id) * 2**_ROW_BITS + row_index
    error_message = "The trips don't fit their keys: load fewer months at once, or in smaller splits"
    in_range = (partition_id < 2**_TASK_BITS) & (row_index < 2**_ROW_BITS)
    return when(in_range, key).otherwise(raise_error(error_message))
