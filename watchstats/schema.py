"""Schemas and column constraints for the nine tables and four call feeds.

Parquet enforces none of these constraints, so they are declared here as metadata. Readers derive
their schemas from it, and the checks and loads in `watchstats.operators` derive their rules from it.
"""

from __future__ import annotations

from dataclasses import dataclass

# Maximum string lengths, in Unicode code points.
SHORT_TEXT_LENGTH = 100
LONG_TEXT_LENGTH = 500

# Lowest and highest score that a user can give.
MIN_SCORE = 0
MAX_SCORE = 10

# Sentinel for date columns that default to the load date.
LOAD_DATE_DEFAULT = object()

# Columns of `movie` that are aggregates of watches and ratings. Exports omit them.
MOVIE_AGGREGATE_COLUMNS = ("attendee", "rate")


@dataclass(frozen=True)
class Field:
    """A column definition. `domain` is a SQL predicate that non-null values must satisfy."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    domain: str | None = None
    unique: bool = False
    parent: str | None = None
    default: object = None


@dataclass(frozen=True)
class InsertCall:
    """The call that inserts rows into a table: its feed, `kind` value and argument names."""

    feed: str
    kind: str | None
    arguments: tuple[str, ...]


def _foreign_key(name: str, parent_table: str) -> Field:
    return Field(name, "bigint", required=True, parent=parent_table)


_ID = Field("id", "bigint", required=True, unique=True)
_NAME = Field("name", "string", required=True, max_length=SHORT_TEXT_LENGTH)
_FIRST_NAME = Field("first_name", "string", required=True, max_length=SHORT_TEXT_LENGTH)
_LAST_NAME = Field("last_name", "string", required=True, max_length=SHORT_TEXT_LENGTH)
_BIO = Field("bio", "string", max_length=LONG_TEXT_LENGTH)
_AGE = Field("age", "int", domain="age > 0")
_GENDER = Field("gender", "boolean")

TABLES: dict[str, tuple[Field, ...]] = {
    "users": (
        _ID,
        _FIRST_NAME,
        _LAST_NAME,
        _AGE,
        Field(
            "email", "string", required=True, max_length=SHORT_TEXT_LENGTH, unique=True
        ),
        Field("is_subscribed", "boolean", default=False),
        Field("subscription_date", "date"),
        _GENDER,
    ),
    "director": (_ID, _FIRST_NAME, _LAST_NAME, _BIO, _AGE, _GENDER),
    "actor": (_ID, _FIRST_NAME, _LAST_NAME, _BIO, _AGE, _GENDER),
    "producer": (_ID, _NAME, Field("country", "string", max_length=SHORT_TEXT_LENGTH)),
    "movie": (
        _ID,
        _NAME,
        Field("release_date", "date", default=LOAD_DATE_DEFAULT),
        Field("summary", "string", max_length=LONG_TEXT_LENGTH),
        _foreign_key("director_id", "director"),
        _foreign_key("producer_id", "producer"),
        Field("genre", "string", max_length=SHORT_TEXT_LENGTH),
        Field("duration", "int", required=True, domain="duration > 0"),
        Field("attendee", "bigint", default=0),
        Field("rate", "double", default=0.0),
    ),
    "movie_actor": (
        _foreign_key("movie_id", "movie"),
        _foreign_key("actor_id", "actor"),
    ),
    "user_movie": (
        _foreign_key("user_id", "users"),
        _foreign_key("movie_id", "movie"),
        Field("seen_min", "int", required=True, domain="seen_min > 0"),
        Field("watch_date", "date", default=LOAD_DATE_DEFAULT),
    ),
    "movie_rate": (
        _foreign_key("user_id", "users"),
        _foreign_key("movie_id", "movie"),
        Field(
            "rate",
            "int",
            required=True,
            domain=f"rate BETWEEN {MIN_SCORE} AND {MAX_SCORE}",
        ),
    ),
    "user_log": (
        _foreign_key("user_id", "users"),
        _foreign_key("movie_id", "movie"),
        Field(
            "actions",
            "string",
            required=True,
            max_length=20,
            domain="actions IN ('rate', 'watch')",
        ),
        Field("log_date", "date", required=True),
    ),
}

# Exports include every table except `user_log`, which is derived from watches and ratings.
EXPORTED_TABLES = tuple(table for table in TABLES if table != "user_log")


def _feed_fields(**argument_types: str) -> tuple[Field, ...]:
    """Build a call feed's schema. `seq` orders the calls; arguments may be null or invalid."""
    return (
        Field("seq", "bigint", required=True, unique=True),
        Field("called_at", "timestamp", required=True),
        *(
            Field(name, data_type, required=name == "kind")
            for name, data_type in argument_types.items()
        ),
    )


FEEDS: dict[str, tuple[Field, ...]] = {
    "user_calls": _feed_fields(
        kind="string",
        user_id="bigint",
        first_name="string",
        last_name="string",
        age="int",
        email="string",
        gender="boolean",
    ),
    "catalog_calls": _feed_fields(
        kind="string",
        first_name="string",
        last_name="string",
        bio="string",
        age="int",
        gender="boolean",
        name="string",
        country="string",
        release_date="string",
        summary="string",
        director_id="bigint",
        producer_id="bigint",
        genre="string",
        duration="int",
        movie_id="bigint",
        actor_ids="array<bigint>",
    ),
    "watch_calls": _feed_fields(
        user_id="bigint",
        movie_ids="array<bigint>",
        seen_mins="array<int>",
        watch_dates="array<string>",
    ),
    "rating_calls": _feed_fields(
        user_id="bigint", movie_ids="array<bigint>", rates="array<int>"
    ),
}

_PERSON_ARGUMENTS = ("first_name", "last_name", "bio", "age", "gender")

INSERT_CALLS: dict[str, InsertCall] = {
    "users": InsertCall(
        "user_calls", "add_user", ("first_name", "last_name", "age", "email", "gender")
    ),
    "director": InsertCall("catalog_calls", "add_director", _PERSON_ARGUMENTS),
    "actor": InsertCall("catalog_calls", "add_actor", _PERSON_ARGUMENTS),
    "producer": InsertCall("catalog_calls", "add_producer", ("name", "country")),
    "movie": InsertCall(
        "catalog_calls",
        "add_movie",
        (
            "name",
            "release_date",
            "summary",
            "director_id",
            "producer_id",
            "genre",
            "duration",
        ),
    ),
    "movie_actor": InsertCall("catalog_calls", "add_cast", ("movie_id", "actor_ids")),
    "user_movie": InsertCall(
        "watch_calls", None, ("user_id", "movie_ids", "seen_mins", "watch_dates")
    ),
    "movie_rate": InsertCall("rating_calls", None, ("user_id", "movie_ids", "rates")),
}

# Tables with a generated id. The other four have no primary key, so duplicate rows are valid.
KEYED_TABLES = tuple(table for table, fields in TABLES.items() if _ID in fields)


def get_fields(table: str) -> tuple[Field, ...]:
    """Return the fields of a table or call feed."""
    return TABLES[table] if table in TABLES else FEEDS[table]


def get_exported_fields(table: str) -> tuple[Field, ...]:
    """Return the fields present in every file of a table: all except the movie aggregates."""
    derived_columns = MOVIE_AGGREGATE_COLUMNS if table == "movie" else ()
    return tuple(
        field for field in get_fields(table) if field.name not in derived_columns
    )


def get_column_names(table: str) -> list[str]:
    """Return the column names of a table or call feed, in declared order."""
    return [field.name for field in get_fields(table)]


def to_ddl(fields: tuple[Field, ...]) -> str:
    """Format `fields` as a Spark DDL schema string."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)
