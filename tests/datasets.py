"""Builders for small test datasets. All names, emails and data errors are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from watchstats.schema import EXPORTED_TABLES, FEEDS, get_exported_fields

NOON = datetime(2024, 2, 1, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}


def build_arrow_table(table, rows):
    """Convert dict or tuple rows of a table or feed to an Arrow table. Omitted columns are null."""
    schema = pa.schema(
        (field.name, _ARROW_TYPES[field.type]) for field in get_exported_fields(table)
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_export(output_dir, **tables):
    """Write all exported tables and feeds as Parquet; any not provided are written empty."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for table in (*EXPORTED_TABLES, *FEEDS):
        arrow_table = build_arrow_table(table, tables.get(table, []))
        pq.write_table(
            arrow_table, f"{output_dir}/{table}.parquet", row_group_size=5000
        )
    return str(output_dir)


def sequence_calls(calls, **defaults):
    """Add a `seq` (10, 20, 30, ...), a timestamp and shared default arguments to each call."""
    return [
        {"seq": 10 * n, "called_at": NOON, **defaults, **call}
        for n, call in enumerate(calls, 1)
    ]


def make_person(id, **values):
    return {"id": id, "first_name": f"First {id}", "last_name": f"Last {id}", **values}


def user(id, **values):
    return make_person(id, **{"email": f"user{id}@example.com", **values})


def make_movie(id, **values):
    defaults = {
        "name": f"Movie {id}",
        "director_id": 1,
        "producer_id": 1,
        "duration": 90,
    }
    return {"id": id, **defaults, **values}


def generate_edge_case_tables(seed=7):
    """Generate random tables from low-cardinality values to force duplicates and key collisions."""
    rng = random.Random(seed)

    def pick(common, *rare):
        return rng.choice(rare) if rare and rng.random() < 0.12 else rng.choice(common)

    names = ["Ada", "ada", "Ada ", "", "Zoë", "Zoë", "O'Neil", "\U0001f3ac" * 100]
    genres = ["drama", "Drama", "drama ", "", None, "war", "Ａ", "\U0001f3ad"]
    ages = [None, 1, 29, 30, 31, 45, 999]
    flags = [True, False, None]
    dates = [
        date(2023, 12, 28) + timedelta(days=n)
        for n in (0, 1, 2, 3, 4, 5, 11, 12, 30, 70)
    ]
    large_id = 2**53 + 1
    ids = {
        "users": [*range(-1, 24), large_id],
        "director": [1, 2, 3, 4, 5],
        "actor": [*range(1, 40), large_id],
        "producer": [1, 2, 3, 4],
        "movie": list(range(0, 30)),
    }

    def pick_fk(table, nullable=False):
        """Pick a foreign key, usually an existing id other than the table's second.

        Occasionally returns an id that a call may insert later, or one that never exists.
        """
        existing = ids[table]
        unmatched = [
            -77,
            existing[-1] + 1,
            existing[-1] + 2,
            existing[-1] + 3,
            *([None] if nullable else []),
        ]
        return pick([existing[0]] * (len(existing) // 4) + existing[2:], *unmatched)

    def make_people(table):
        return [
            (
                id,
                pick(names),
                pick(names),
                pick(["a\tb\n", None]),
                pick(ages, 0),
                pick(flags),
            )
            for id in ids[table]
        ]

    def pick_text(max_length=100):
        return pick(names, None, "x" * max_length, "x" * max_length + " ")

    def pick_date_string():
        invalid = [
            "2023-02-29",
            "2024-1-05",
            "2024-01-05 ",
            "2024-01-05\n",
            "0000-01-01",
            "",
            "n/a",
        ]
        return pick(
            ["2024-02-01", "2024-02-29", "2021-07-04", "2024-02-05"],
            *invalid,
            *[None] * 9,
        )

    def make_array(size, make_element):
        length = pick([size], None, 0, size + 1, max(size - 1, 0))
        return None if length is None else [make_element() for _ in range(length)]

    def make_feed(count, make_call):
        seqs = [*rng.sample(range(-50, 200_000), count - 2), 2**62 + 1, 2**62 + 2]
        midnight = datetime(2024, 2, 5, tzinfo=UTC)
        times = [
            NOON,
            midnight,
            midnight - timedelta(microseconds=1),
            NOON + timedelta(days=5),
        ]
        return [
            {"seq": seq, "called_at": pick(times), **make_call(rng.randint(1, 4))}
            for seq in seqs
        ]

    def make_account_call(_):
        return {
            "kind": pick(
                ["add_user", "patch_user", "patch_user", "rename_user"], "delete_user"
            ),
            "user_id": pick_fk("users", nullable=True),
            "first_name": pick([pick_text()], None),
            "last_name": pick_text(),
            "age": pick(ages, 0, -3),
            "email": pick(
                [f"{rng.randrange(60)}@example.com"] * 2 + [None], "X" * 101, ""
            ),
            "gender": pick(flags),
        }

    def make_catalog_call(size):
        kinds = [
            "add_director",
            "add_actor",
            "add_producer",
            "add_movie",
            "add_movie",
            "add_cast",
        ]
        return make_account_call(size) | {
            "kind": pick(kinds),
            "bio": pick_text(500),
            "name": pick_text(),
            "country": pick_text(),
            "release_date": pick_date_string(),
            "summary": pick_text(500),
            "director_id": pick_fk("director", nullable=True),
            "producer_id": pick_fk("producer", nullable=True),
            "genre": pick(genres, "g" * 101),
            "duration": pick([1, 90], 0, None),
            "movie_id": pick_fk("movie", nullable=True),
            "actor_ids": make_array(size, lambda: pick_fk("actor", nullable=True)),
        }

    def make_activity_call(size):
        return {
            "user_id": pick_fk("users", nullable=True),
            "movie_ids": make_array(size, lambda: pick_fk("movie", nullable=True)),
            "seen_mins": make_array(
                size, lambda: pick([1, 90, 2**31 - 1], 0, -1, None)
            ),
            "watch_dates": make_array(size, pick_date_string),
            "rates": make_array(size, lambda: pick([0, 6, 7, 10, 10], -1, 11, None)),
        }

    return {
        "users": [
            (
                id,
                pick(names),
                pick(names),
                pick(ages, 0, -5),
                f"{rng.randrange(40)}@example.com",
            )
            + (pick(flags), pick(dates, None), pick(flags))
            for id in ids["users"]
        ],
        "director": make_people("director"),
        "actor": make_people("actor"),
        "producer": list(zip(ids["producer"], names, ["USA", None, "USA ", "usa"])),
        "movie": [
            (
                id,
                pick(names[:3]),
                pick(dates, None),
                pick(names, None),
                pick_fk("director"),
            )
            + (pick_fk("producer"), pick(genres), pick([1, 90, 120], 0))
            for id in ids["movie"]
        ],
        "movie_actor": [(pick_fk("movie"), pick_fk("actor")) for _ in range(130)],
        "user_movie": [
            (pick_fk("users"), pick_fk("movie"), pick([1, 45, 90], 0, 2**31 - 1))
            + (pick(dates, None, date(1969, 12, 31), date(2037, 12, 31)),)
            for _ in range(420)
        ],
        "movie_rate": [
            (pick_fk("users"), pick_fk("movie"), pick([5, 6, 7, 7, 8, 10], 0, 11, -1))
            for _ in range(170)
        ],
        "user_calls": make_feed(220, make_account_call),
        "catalog_calls": make_feed(300, make_catalog_call),
        "watch_calls": make_feed(160, make_activity_call),
        "rating_calls": make_feed(120, make_activity_call),
    }
