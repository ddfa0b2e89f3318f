"""Small input tables consisting largely of edge cases.

All data is synthetic, including the malformed strings and the object keys.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterlake import Month
from meterlake.schemas import DROPOFF_COL, PICKUP_COL, SOURCE_COLUMNS
from tests.builders import (
    FEBRUARY,
    INF,
    JANUARY,
    MARCH,
    NAN,
    RAW_SCHEMA,
    feed_record,
    feed_table,
    raw_table,
    trip,
)

HUGE_ID = 2**40

# October has no invalid rows, November no file, April no valid trips, and June only reissued files.
OCTOBER = Month(2023, 10)
DECEMBER = Month(2023, 12)
APRIL = Month(2024, 4)
MAY = Month(2024, 5)
JUNE = Month(2024, 6)

EDGE_CASE_VALUES = {
    "vendorid": [None, HUGE_ID, -1],
    PICKUP_COL: [None, datetime(2002, 6, 1), datetime(2087, 1, 1)],
    DROPOFF_COL: [None, datetime(1970, 1, 1)],
    "passenger_count": [None, NAN, INF, 0.0, 0.9, 1.9, -1.0, 2.0**31, 2.0**31 - 0.5],
    "trip_distance": [None, NAN, INF, -INF, 0.0, -0.0, -3.0, 65535.0],
    "rate_code": [None, 2.0, 5.0],
    "offline_flag": [None, "", " y"],
    "pulocationid": [None, HUGE_ID, -5, 999],
    "dolocationid": [None, HUGE_ID, -5, 999],
    "payment_type": [None, 0, 2],
    "fare_amount": [None, NAN, INF, 0.0, -0.0, -7.0, 400.0],
    "tip_amount": [None, NAN, INF, 0.0, -0.0, -1.0],
    "congestion_fee": [None, NAN, 2.5],
    "total_amount": [None, NAN, INF, -INF, 0.0, -20.0],
}

EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "N/A",
        "null",
        "NaN",
        "nan",
        "-NaN",
        "Infinity",
        "inf",
        "two",
        "1d",
        "0x10",
    ),
    *(
        "2.0",
        "+2",
        "002",
        " 3 ",
        "3.",
        ".5",
        ".",
        "1.9",
        "-0.9",
        "1e1",
        "1E-1",
        "1e",
        "1e400",
    ),
    *(
        "1,5",
        "$4",
        "２",
        "2\n",
        "\t2",
        "1_0",
        "2147483647",
        "2147483648",
        "9" * 40,
        "2 " + "😀" * 50,
    ),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "2023",
        "2023-03-04",
        "2023-03-04 17:07",
        "03/04/2023 17:07",
        "2023-3-4 7:07:57",
    ),
    *("2023-03-04T17:07:57", "  2023-03-04 17:07:57 ", "2023-03-04 17:07:57.9", "now"),
    *(
        "2023-03-04 17:07:57.123456",
        "2023-03-04 17:07:57.1234567",
        "2023-03-04 17:07:57.",
    ),
    *(
        "2023-02-29 10:00:00",
        "2024-02-29 10:00:00",
        "2023-03-04 24:00:00",
        "2023-03-04 23:59:60",
    ),
    *("0000-00-00 00:00:00", "2023-03-04 17:07:57Z", "2023-03-04 17:07:57\n"),
]


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(7)
    raw_trips = _make_raw_trips(rng)
    tables = {
        "raw_trips": raw_table(raw_trips),
        "reissued_trips": _make_reissued_trips(raw_trips, rng),
        "text_trips": _make_text_trips(),
        "lake_objects": _make_lake_objects(),
        "zones": _make_zones(),
        "run_requests": _make_run_requests(),
        "trip_feed": _make_trip_feed(raw_trips, rng),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=97)


def _make_random_trip(month: Month, rng: random.Random) -> dict:
    """Generate a trip with coarse-grained timestamps, so ties and boundary values are common."""
    start = datetime(*month, rng.choice([1, 2, 8, 15, 22, 28, 29])) + timedelta(
        hours=rng.choice([0, 8, 9, 23]),
        minutes=5 * rng.randrange(12),
        microseconds=rng.choice([0, 0, 0, 1, 900_000]),
    )
    miles = rng.randrange(1, 250) / 10
    seconds = rng.choice(
        [-600, 0, 0.5, 300, 300, 600, 900, 900, 3600, 7500, 86400, 86401]
    )
    fare = round(3 + 2 * miles + rng.random(), 2)
    tip = rng.choice([0.0, 1.5, 4.0])
    return trip(
        start,
        seconds,
        vendorid=rng.choice([1, 2, 2, 2]),
        passenger_count=float(rng.randint(1, 4)),
        trip_distance=miles,
        pulocationid=rng.randint(1, 7),
        dolocationid=rng.randint(1, 9),
        fare_amount=fare,
        tip_amount=tip,
        total_amount=fare + tip,
    )


def _make_raw_trips(rng: random.Random) -> list[dict]:
    rows = [_make_random_trip(OCTOBER, rng) for _ in range(60)]
    for month in (DECEMBER, JANUARY, FEBRUARY, MARCH, MAY):
        valid_rows = [_make_random_trip(month, rng) for _ in range(120)]
        edge_case_rows = [
            _make_random_trip(month, rng) | {name: value}
            for name, values in EDGE_CASE_VALUES.items()
            for value in values
            if not (
                name == "total_amount" and value is NAN and month in (JANUARY, MARCH)
            )
        ]
        rows += valid_rows + edge_case_rows + edge_case_rows[::3]
    jan_feb_rows = [
        row for row in rows if row["file_year"] == 2024 and row["file_month"] <= 2
    ]
    march_partition = {"file_year": 2024, "file_month": 3}
    resent_rows = [row | march_partition for row in jan_feb_rows[::7]]
    late_rows = [
        _make_random_trip(month, rng) | march_partition
        for month in (JANUARY, Month(2023, 11), MAY) * 4
    ]
    late_rows += [_make_random_trip(APRIL, rng) | {"file_month": 5}]
    reversals = [
        row | {"total_amount": -row["total_amount"]} for row in jan_feb_rows[:40:2]
    ]
    hot_key_rows = [trip("2024-02-15 08:30:00", pulocationid=3, dolocationid=4)] * 600
    invalid_april_rows = [trip("2024-04-03 12:00:00", passenger_count=0.0)] * 3
    rows += (
        resent_rows
        + late_rows * 2
        + reversals
        + reversals[:3]
        + hot_key_rows
        + invalid_april_rows
    )
    rows += [hot_key_rows[0] | {"total_amount": -20.0} | march_partition] * 5
    rng.shuffle(rows)
    return rows


def _make_reissued_trips(raw_trips: list[dict], rng: random.Random) -> pa.Table:
    def to_int_or_none(number: float | None) -> int | None:
        return int(number) if number is not None and abs(number) < INF else None

    def get_month_rows(month: Month) -> list[dict]:
        return [
            row for row in raw_trips if (row["file_year"], row["file_month"]) == month
        ]

    corrected_rows = [
        row | {"tip_amount": 9.0} for row in get_month_rows(FEBRUARY)[:20]
    ]
    non_thursday_rows = [
        row
        for row in get_month_rows(FEBRUARY)
        if row[PICKUP_COL] and row[PICKUP_COL].weekday() != 3
    ]
    files = {
        (FEBRUARY, 2): get_month_rows(FEBRUARY)[::2],
        (FEBRUARY, 10): non_thursday_rows
        + corrected_rows
        + [trip("2024-01-09 10:00:00", file=FEBRUARY)],
        (DECEMBER, 2): [trip("2023-12-05 10:00:00", total_amount=0.0)],
        (JUNE, 3): [_make_random_trip(JUNE, rng) for _ in range(5)],
        (JUNE, 4): [_make_random_trip(JUNE, rng) for _ in range(9)],
    }
    types = {
        field.name: field.type for field in RAW_SCHEMA if field.name != "offline_flag"
    }
    types |= {"passenger_count": pa.int64(), "rate_code": pa.int64()}
    types |= {"revision": pa.int32(), "booking_channel": pa.string()}
    rows = [
        row
        | {name: to_int_or_none(row[name]) for name in ("passenger_count", "rate_code")}
        | {"revision": revision, "booking_channel": rng.choice(["app", "", None])}
        for (_, revision), file_rows in files.items()
        for row in file_rows
    ]
    return pa.Table.from_pylist(rows, pa.schema(types))


def _make_trip_feed(raw_trips: list[dict], rng: random.Random) -> pa.Table:
    """Build the May and June feed with slight clock skew and early or late deliveries."""
    delivery_times = [
        datetime(2024, 5, 2, 9) + timedelta(weeks=week) for week in range(10)
    ]
    trips = [row for row in raw_trips if row["file_month"] == MAY.month]
    trips += [_make_random_trip(JUNE, rng) for _ in range(60)]
    rows = []
    for row in trips + trips[::5]:
        clock_skew = timedelta(seconds=rng.choice([0, 0, 0, -60, 60, 60.5, 150]))
        due_at = next(
            (
                time
                for time in delivery_times
                if row[PICKUP_COL] and time >= row[PICKUP_COL]
            ),
            delivery_times[-1],
        )
        shifted_row = row | {
            PICKUP_COL: row[PICKUP_COL] and row[PICKUP_COL] + clock_skew
        }
        rows.append(
            feed_record(
                shifted_row, rng.choice([due_at, due_at, rng.choice(delivery_times)])
            )
        )
    return feed_table(rows)


def _make_text_trips() -> pa.Table:
    valid_trip = trip("2023-03-04 17:00:00")
    base_row = {name: str(valid_trip[name]) for name in SOURCE_COLUMNS} | {
        "file_year": 2023
    }
    rows = [
        base_row | {"file_month": 3, name: text}
        for name in SOURCE_COLUMNS
        for text in (
            EDGE_CASE_TIMESTAMPS
            if name in (PICKUP_COL, DROPOFF_COL)
            else EDGE_CASE_NUMBERS
        )
    ]
    types = dict.fromkeys([*SOURCE_COLUMNS, "meter_note"], pa.string())
    types |= {"file_year": pa.int32(), "file_month": pa.int32()}
    return pa.Table.from_pylist(
        [*rows, base_row | {"file_month": 4}] * 2, pa.schema(types)
    )


def _make_lake_objects() -> pa.Table:
    old_dates = [date(2024, 4, 1)]
    new_dates = [date(2024, 6, 1)]
    all_dates = old_dates + new_dates
    default_columns = [("VendorID", "bigint"), ("fare", "double")]
    duplicate_columns = [("b", "y"), ("B", "x")]
    null_partition = "__HIVE_DEFAULT_PARTITION__"
    objects = [
        (
            "bronze/trips/year=2024/month=01/yellow_tripdata_2024-01.parquet",
            all_dates,
            1,
            default_columns,
        ),
        (
            "bronze/trips/year=2024/month=1/second.parquet",
            new_dates,
            1,
            [("vendorid", "INT")],
        ),
        (
            "bronze/trips/year=2024/month=02/yellow_tripdata_2024-02.parquet",
            old_dates,
            2,
            [("x", "int")],
        ),
        (
            "bronze/trips/year=2024/month=03/yellow_tripdata_2024-03.parquet\n",
            new_dates,
            1,
            default_columns,
        ),
        (
            "bronze/trips/year=2024/month=04/yellow_tripdata_2024-04.PARQUET",
            new_dates,
            1,
            default_columns,
        ),
        (
            "bronze/trips/year=2024/month=05/yellow_tripdata_2024-05.parquet",
            new_dates,
            5,
            None,
        ),
        ("bronze/trips/year=2024/month=06/a.parquet", new_dates, 1, []),
        ("bronze/trips/year=2024/month=07/a.parquet", new_dates, 1, default_columns),
        ("bronze/trips/year=20245/month=01/a.parquet", new_dates, 1, default_columns),
        (
            "bronze/trips/year=２０２４/month=01/a.parquet",
            new_dates,
            1,
            default_columns,
        ),
        (
            "bronze/trips/year=2024/pickup_month=1/a.parquet",
            new_dates,
            1,
            default_columns,
        ),
        (
            "bronze/trips/year=2024/month=01/deeper/a.parquet",
            new_dates,
            1,
            default_columns,
        ),
        ("bronze/year=2024/month=01/a.parquet", new_dates, 1, default_columns),
        ("Bronze/trips/year=2024/month=01/a.parquet", new_dates, 1, default_columns),
        (
            "silver/trips/pickup_year=2024/pickup_month=1/a.parquet",
            all_dates,
            2,
            [("a", None), None],
        ),
        (
            "silver/trips/pickup_year=2024/pickup_month=1/b=c.parquet",
            new_dates,
            3,
            [(None, "int")],
        ),
        (
            "silver/trips/pickup_year=2024/pickup_month=1/.c.parquet",
            new_dates,
            9,
            default_columns,
        ),
        (
            "silver/trips/pickup_year=2024/pickup_month=5/a.parquet",
            new_dates,
            4,
            [("É ", "z")] * 2,
        ),
        (
            "silver/trips/pickup_year=2024/pickup_month=6/a.parquet",
            new_dates,
            1,
            duplicate_columns,
        ),
        (
            "silver/trips/_temporary/0/pickup_year=2024/pickup_month=1/a.parquet",
            new_dates,
            9,
            default_columns,
        ),
        (
            f"silver/trips/pickup_year={null_partition}/pickup_month={null_partition}/a.parquet",
            all_dates,
            1,
            default_columns,
        ),
        (
            f"silver/trips/pickup_year=2024/pickup_month={null_partition}/a.parquet",
            new_dates,
            1,
            default_columns,
        ),
        (
            "silver/two\nlines/pickup_year=2024/pickup_month=13/a.parquet",
            new_dates,
            1,
            default_columns,
        ),
        (
            "silver/trips/year=1/month=1/year=2/month=2/a.parquet",
            new_dates,
            1,
            default_columns,
        ),
        ("silver/trips/_SUCCESS", all_dates, 1, None),
        (
            "gold/trips/daily_summary/pickup_year=2024/pickup_month=1/a.parquet",
            new_dates,
            3,
            default_columns,
        ),
        (
            "gold/trips/hourly_demand/pickup_year=2024/pickup_month=1/a.parquet",
            new_dates,
            4,
            default_columns,
        ),
        (
            "gold/trips/daily_summary/pickup_year=2024/pickup_month=6/a.parquet",
            new_dates,
            3,
            default_columns,
        ),
        (
            "gold/trips/other/pickup_year=2024/pickup_month=9/a.parquet",
            new_dates,
            3,
            default_columns,
        ),
        (
            "gold/" + "deep/" * 4000 + "year=2024/month=01/a.parquet",
            new_dates,
            1,
            default_columns,
        ),
    ]
    column_struct = pa.struct({"col_name": pa.string(), "col_type": pa.string()})
    schema = pa.schema(
        {
            "object_key": pa.string(),
            "listed_on": pa.date32(),
            "size_bytes": pa.int64(),
            "modified_at": pa.timestamp("us"),
            "file_columns": pa.list_(column_struct),
        }
    )
    listing_entries = [
        (
            key,
            listed_on,
            len(key) * listed_on.month,
            datetime(2024, 3, modified_day),
            columns,
        )
        for key, listing_dates, modified_day, columns in objects
        for listed_on in listing_dates
    ]
    rows = [dict(zip(schema.names, values, strict=True)) for values in listing_entries]
    return pa.Table.from_pylist(rows + rows[::2], schema)


def _make_zones() -> pa.Table:
    names = ["Harbour", "Harbour", None, " Café ", "Unknown", "Airport", "Moor", "Far"]
    return pa.table(
        {
            "locationid": [1, 2, 3, 4, 5, 6, 77, HUGE_ID],
            "district": [
                "North",
                "North",
                "north",
                "North ",
                None,
                "Süd",
                "Unvisited",
                "Süd",
            ],
            "zone_name": names,
            "service_area": [
                "core",
                "core",
                "outer",
                None,
                None,
                "airport",
                "outer",
                "outer",
            ],
        }
    )


def _make_run_requests() -> pa.Table:
    requested_months = [
        *(
            FEBRUARY,
            FEBRUARY,
            FEBRUARY,
            JANUARY,
            MARCH,
            APRIL,
            APRIL,
            MAY,
            OCTOBER,
            (2023, 11),
        ),
        *(
            (2024, 0),
            (2024, 13),
            (2, 2024),
            (24, 2),
            (-2024, 2),
            (None, 2),
            (2024, None),
        ),
    ]
    return pa.table(
        {
            "request_id": [100 - index for index in range(len(requested_months))],
            "requested_at": [
                datetime(2024, 7, 1 + index // 2)
                for index in range(len(requested_months))
            ],
            "trigger_kind": ["manual"] * len(requested_months),
            "run_year": pa.array([year for year, _ in requested_months], pa.int32()),
            "run_month": pa.array([month for _, month in requested_months], pa.int32()),
            "remark": pa.nulls(len(requested_months), pa.string()),
        }
    )
