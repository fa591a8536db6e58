"""Helpers for building small retail test datasets. All names, IDs and malformed lines are synthetic."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USER_ACTIVITY,
    Feed,
)

RowsByFeed = Mapping[Feed, Sequence[tuple]]

_LANDING_LINES_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "arrived_at": pa.timestamp("us"),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    }
)

# Covers both sides of each run's cutoff, plus a time in the DST gap of the cluster session's time zone.
_BOUNDARY_TIMESTAMPS = [
    None,
    datetime(2024, 6, 1, 12, 4, 59),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 31, 23, 59, 59, 999999),
    datetime(2025, 4, 1),
    datetime(2025, 7, 15),
]
_BOUNDARY_DATES = [
    date(1970, 1, 1),
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2024, 2, 29),
    date(2024, 6, 1),
    date(2024, 12, 31),
    date(2025, 3, 9),
    date(2025, 3, 31),
    date(2025, 4, 1),
    date(2025, 5, 30),
    date(2025, 5, 31),
    date(2029, 12, 28),
    date(2029, 12, 29),
]
_BLANKS = [None, "", "  "]
_MALFORMED_FIELDS = [
    '"open',
    '"a"b',
    '""',
    "",
    "2025-02-30",
    "1e3",
    "12,5",
    "+2.505",
    "99999999.995",
    'b"are',
    "\t",
]


def create_raw_df(spark: SparkSession, feed: Feed, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(feed.schema)), feed.schema
    )


def append_rows(data_dir: Path | str, rows_by_feed: RowsByFeed) -> dict[Feed, str]:
    """Append a Parquet file to each feed's raw table under ``data_dir`` and return the table paths."""
    table_paths = {
        feed: Path(data_dir) / f"raw [{feed.name}] 100%" for feed in rows_by_feed
    }
    for feed, path in table_paths.items():
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(rows_by_feed[feed], to_arrow_schema(feed.schema)),
            path / f"{len([*path.iterdir()])}.parquet",
        )
    return {feed: str(path).replace("[", r"\[") for feed, path in table_paths.items()}


def write_dataset(
    data_dir: Path, rows_by_feed: RowsByFeed, landing_lines: Sequence[tuple] = ()
) -> str:
    """Write a dataset to ``data_dir``, with empty tables for feeds missing from ``rows_by_feed``."""
    for feed in FEEDS:
        pq.write_table(
            _to_arrow_table(rows_by_feed.get(feed, []), to_arrow_schema(feed.schema)),
            data_dir / f"raw_{feed.name}.parquet",
        )
    pq.write_table(
        _to_arrow_table(landing_lines, _LANDING_LINES_SCHEMA),
        data_dir / "landing_lines.parquet",
    )
    return str(data_dir)


def write_edge_case_dataset(data_dir: Path, seed: int = 1) -> str:
    rows_by_feed = generate_edge_case_rows(seed)
    return write_dataset(
        data_dir,
        rows_by_feed,
        list(_generate_landing_lines(rows_by_feed, Random(seed))),
    )


def generate_edge_case_rows(seed: int = 1) -> RowsByFeed:
    """Generate feeds with nulls, ties, near-duplicate IDs, boundary dates and a hot key in a third of the rows."""
    rng = Random(seed)

    def sample_with_noise(valid_values: Sequence, invalid_values: Sequence = (None,)):
        return rng.choice(invalid_values if rng.random() < 0.08 else valid_values)

    def random_key(prefix: str, cardinality: int) -> str | None:
        number = 0 if rng.random() < 1 / 3 else rng.randrange(cardinality)
        return sample_with_noise(
            [f"{prefix}{number}"],
            [None, "", f"{prefix.lower()}{number}", f"{prefix}{number} "],
        )

    def random_amount() -> Decimal | None:
        cents = sample_with_noise(
            [
                1,
                995,
                10_000,
                33_333,
                50_000,
                9_999_999_999 if rng.random() < 0.1 else 7,
            ],
            [0, -1, None],
        )
        return None if cents is None else Decimal(cents).scaleb(-2)

    def random_timestamp() -> datetime | None:
        midnight = datetime.combine(
            rng.choice(_BOUNDARY_DATES[: rng.randint(1, len(_BOUNDARY_DATES))]),
            datetime.min.time(),
        )
        offset = timedelta(
            minutes=30 * rng.randint(-1, 5), microseconds=rng.choice([0, 0, 1])
        )
        return sample_with_noise([midnight + offset])

    names = [
        "Ann",
        "ann",
        " Bo",
        "\t",
        'Cy, "Jr"',
        "\N{FULLWIDTH TILDE}",
        "\U0001f600x",
        "e\u0301\\",
    ]
    cities = ["Gießen", "GIESSEN", "Åre "]
    event_types = [
        "view",
        " VIEW ",
        "add_to_cart",
        "checkout",
        "chec\N{KELVIN SIGN}out",
        "Purchase",
        "search",
    ]
    feed_specs = {
        CUSTOMERS: (
            210,
            lambda: (
                random_key("C", 45),
                sample_with_noise(names, _BLANKS),
                sample_with_noise(cities, _BLANKS),
            ),
        ),
        PRODUCTS: (
            120,
            lambda: (
                random_key("P", 24),
                sample_with_noise(names, _BLANKS),
                sample_with_noise(["toys", "Toys ", "all"], _BLANKS),
            ),
        ),
        ORDERS: (
            900,
            lambda: (
                random_key("O", 220),
                random_key("C", 40),
                sample_with_noise(_BOUNDARY_DATES),
            ),
        ),
        ORDER_ITEMS: (
            2400,
            lambda: (random_key("I", 900), random_key("O", 230), random_key("P", 26)),
        ),
        USER_ACTIVITY: (
            2400,
            lambda: (
                random_key("A", 1200),
                random_key("C", 60),
                sample_with_noise(event_types, _BLANKS),
            ),
        ),
    }
    last_field_generators = {
        CUSTOMERS: lambda: sample_with_noise(_BOUNDARY_DATES),
        PRODUCTS: random_amount,
        ORDERS: random_amount,
        ORDER_ITEMS: lambda: sample_with_noise([1, 1, 2, 3, 10**12], [0, -1, None]),
        USER_ACTIVITY: random_timestamp,
    }
    rows_by_feed = {}
    for feed, (row_count, generate_first_fields) in feed_specs.items():
        base_rows = [
            (
                *generate_first_fields(),
                last_field_generators[feed](),
                rng.choice(_BOUNDARY_TIMESTAMPS),
            )
            for _ in range(row_count)
        ]
        rows_by_feed[feed] = base_rows + rng.sample(base_rows, row_count // 10)
    return rows_by_feed


def _generate_landing_lines(rows_by_feed: RowsByFeed, rng: Random) -> Iterator[tuple]:
    def to_noisy_csv_field(value) -> str:
        if rng.random() < 0.02:
            return rng.choice(_MALFORMED_FIELDS)
        if value is None:
            return ""
        text = str(value)
        return text if text.isalnum() else ' "' + text.replace('"', '""') + '" '

    file_names = [
        "a.csv",
        "2024/b c+d%20=é.csv",
        "_e.csv",
        "f.csv.gz",
        "g.CSV",
        "h.csv.tmp",
    ]
    file_names += [
        "клиенты_магазина_москва_январь_февраль.csv",
        "i" * 1000 + ".csv",
        "j" * 300 + ".csv.gz",
        "k" * 5000 + ".tmp",
    ]
    for feed, records in rows_by_feed.items():
        file_arrivals = [
            (f"{feed.name}/{name}", rng.choice(_BOUNDARY_TIMESTAMPS[1:-1]))
            for name in file_names
        ]
        file_arrivals += [
            (f"{feed.name}/a.csv", _BOUNDARY_TIMESTAMPS[-1]),
            (f"other/{feed.name}.csv", _BOUNDARY_TIMESTAMPS[1]),
        ]
        for index, file_arrival in enumerate(file_arrivals):
            csv_rows = [
                [*map(to_noisy_csv_field, record[:4]), "extra"]
                for record in records[index % 3 :: 3]
            ]
            lines = [
                ",".join(record[: rng.choice([4] * 18 + [2, 5])]) for record in csv_rows
            ]
            for line_no, line in enumerate(
                [",".join(feed.fields), "", *lines, "  "], start=1
            ):
                yield (*file_arrival, line_no + line_no // 50, line)


def _to_arrow_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
