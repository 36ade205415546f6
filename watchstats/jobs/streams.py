"""File-source streaming jobs. Each processes all available files and returns its output table.

`source` has the layout of an export, and new files arrive in its `<table>.parquet` folders. Calls
may arrive in a separate folder, `calls`; `source` can then be a store, and `output` the same store.
Rerunning a job with the same `output` resumes it: it reads only new files and completes any
interrupted batch. `files_per_batch` limits the size of a micro-batch. For a long-running query,
use `watchstats.streaming` with a trigger interval.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from watchstats.database import Database
from watchstats.jobs import EXPORT_DAY, resolve_output_folder
from watchstats.jobs.loads import count_movie_activity, build_movie_overview
from watchstats.operators.user_changes import EDIT_VERSIONS, SIGNUPS
from watchstats.schema import FEEDS, TABLES, to_ddl
from watchstats.sources.store import open_database, open_store
from watchstats.sources.tables import stream_table
from watchstats.streaming import calls as call_streams
from watchstats.streaming import facts, favorites

_FACT_TABLES = ("user_movie", "movie_rate")


def stream_activity_log(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Stream stored watches and ratings into one activity log, dated `as_of` or on arrival."""
    output = resolve_output_folder(spark, output)
    watches, ratings = (
        stream_table(spark, source, table, files_per_batch) for table in _FACT_TABLES
    )
    facts.stream_activity_log(watches, ratings, output, as_of).awaitTermination()
    return spark.read.schema(to_ddl(TABLES["user_log"])).parquet(f"{output}/user_log")


def backfill_activity_log(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run `stream_activity_log` with the service's export date as the log date."""
    return stream_activity_log(spark, source, output, files_per_batch, EXPORT_DAY)


def stream_watched_and_rated(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit each rating once a watch with the same user and movie has arrived."""
    output = resolve_output_folder(spark, output)
    watches, ratings = (
        stream_table(spark, source, table, files_per_batch) for table in _FACT_TABLES
    )
    facts.stream_watched_and_rated(watches, ratings, output).awaitTermination()
    schema = "user_id bigint, movie_id bigint, user_rate int"
    return spark.read.schema(schema).parquet(f"{output}/watched_and_rated")


def stream_attendance(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each movie's lifetime watch count."""
    output = resolve_output_folder(spark, output)
    watches = stream_table(spark, source, "user_movie", files_per_batch)
    facts.stream_attendance(watches, output).awaitTermination()
    return open_store(spark, output)["attendance"]


def stream_ratings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each movie's rating count and mean rating."""
    output = resolve_output_folder(spark, output)
    ratings = stream_table(spark, source, "movie_rate", files_per_batch)
    facts.stream_ratings(ratings, output).awaitTermination()
    return open_store(spark, output)["ratings"]


def stream_top_movies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a ranking of the three most watched movies, per genre and overall."""
    db = _run_stream_to_completion(
        facts.stream_top_movies, "user_movie", spark, source, output, files_per_batch
    )
    return db["top_movies"]


def stream_favorite_genre(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each user's most watched genre."""
    output = resolve_output_folder(spark, output)
    catalog = open_database(spark, source)
    watches = stream_table(spark, source, "user_movie", files_per_batch)
    favorites.stream_genre_counts(watches, catalog, output).awaitTermination()
    favorites.stream_favorite_genre(catalog, output).awaitTermination()
    return open_store(spark, output)["favorite_genre"]


def stream_daily_genre_watches(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain watch counts and minutes per day and genre, updating past days with late data."""
    start_query = facts.stream_daily_genre_watches
    db = _run_stream_to_completion(
        start_query, "user_movie", spark, source, output, files_per_batch
    )
    return db["daily_genre_watches"]


def stream_signups(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Insert users as their sign-ups arrive. Return the new users with the `seq` of their call."""
    start_query = call_streams.stream_signups
    db = _run_stream_to_completion(
        start_query, "user_calls", spark, source, output, files_per_batch, calls
    )
    new_users = db[SIGNUPS].join(db["users"], "id")
    return new_users.drop("is_subscribed", "subscription_date")


def stream_user_edits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Merge name and age edits as they arrive. Return every user with their latest edit's `seq`."""
    start_query = call_streams.stream_user_edits
    db = _run_stream_to_completion(
        start_query, "user_calls", spark, source, output, files_per_batch, calls
    )
    users = db["users"].join(db[EDIT_VERSIONS], "id", "left")
    return users.select("id", "first_name", "last_name", "age", "last_seq")


def stream_ingest_activity(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Ingest watch and rating calls as they arrive. Return each movie's totals and log count."""
    feeds = ["watch_calls", "rating_calls"]
    db = _apply_feeds(feeds, spark, source, output, files_per_batch, calls)
    movies = count_movie_activity(db, call_streams.streamed_log_counts(db))
    return movies.select("id", "attendee", "rate", "logged")


def stream_all_calls(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    calls: str | None = None,
) -> DataFrame:
    """Apply all four feeds to the store. Return each movie's credits, totals and log count."""
    db = _apply_feeds(FEEDS, spark, source, output, files_per_batch, calls)
    return build_movie_overview(db, call_streams.streamed_log_counts(db))


def _run_stream_to_completion(
    start: Callable[[DataFrame, Database, str], StreamingQuery],
    table: str,
    spark: SparkSession,
    source: str,
    output: str | None,
    files_per_batch: int | None,
    inbox: str | None = None,
) -> Database:
    output = resolve_output_folder(spark, output)
    stream_df = stream_table(spark, inbox or source, table, files_per_batch)
    start(stream_df, open_database(spark, source), output).awaitTermination()
    return open_store(spark, output)


def _apply_feeds(
    names: Iterable[str],
    spark: SparkSession,
    source: str,
    output: str | None,
    files_per_batch: int | None,
    inbox: str | None,
) -> Database:
    output = resolve_output_folder(spark, output)
    feeds = {
        name: stream_table(spark, inbox or source, name, files_per_batch)
        for name in names
    }
    call_streams.stream_calls(
        feeds, open_database(spark, source), output
    ).awaitTermination()
    return open_store(spark, output)
