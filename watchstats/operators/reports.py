"""The fifteen standard reports.

Eight of them filter by one movie, user, director, actor, producer or genre. Omitting the key
returns rows for all keys; an unknown key or None returns no rows. Duplicate watches, credits and
names produce duplicate rows unless a report says otherwise, and string comparisons are exact.

Most names are added with plain joins to the stored tables. This lets Spark apply its skew join
optimization directly and push a filter on the report's key down to the scans on both sides.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.functions.means import mean_ceiling, mean_is_below, to_tenths
from watchstats.operators.totals import movies_with
from watchstats.plans.joins import hint_hash_join, lookup_join, union_all
from watchstats.plans.ordering import top_n_per_group, with_rank
from watchstats.plans.sizing import dealt_by

# Minimum rating for a movie to count as acclaimed.
ACCLAIMED_RATE = 7.0

# Optional table holding the full `movie_viewers` result, so that names are joined only once.
NAMED_WATCHES = "named_watches"


class KeySelector(Enum):
    ALL = "all"
    # Same rows as ALL, for callers that join the result on the report's key. Reports on watches and
    # ratings then partition by that key last, so the downstream join needs no extra shuffle.
    EACH = "each"


ALL, EACH = KeySelector.ALL, KeySelector.EACH
Key = int | str | None | KeySelector


def movie_viewers(db: Database, movie_id: Key = ALL) -> DataFrame:
    """Return a movie's viewers, one row per watch."""
    return _named_watches(db, "movie_id", movie_id)


def watch_history(db: Database, user_id: Key = ALL) -> DataFrame:
    """Return the movies a user watched, one row per watch."""
    return _named_watches(db, "user_id", user_id).drop("movie_id")


def rated_history(db: Database, user_id: Key = ALL) -> DataFrame:
    """Return a user's scores for movies they watched, with each movie's rating. Rows are deduplicated."""
    scores = _filter_by_key(db["movie_rate"], "user_id", user_id).withColumnRenamed(
        "rate", "user_rate"
    )
    join_keys = ["user_id", "movie_id"]
    candidates = scores if user_id is EACH else scores.distinct()
    viewer_scores = union_all(
        candidates.join(watches.select(join_keys).distinct(), join_keys, "left_semi")
        for watches in _get_watch_frames(db, "user_id", user_id)
    )
    movies = movies_with(
        db, "rate", needed=_ids_if_keyed(scores, "movie_id", user_id)
    ).selectExpr("id AS movie_id", "name AS movie", "rate AS movie_rate")
    history = lookup_join(viewer_scores, movies, "movie_id").drop("movie_id")
    history = (
        dealt_by(history, "user_id", scores) if user_id is EACH else history
    ).distinct()
    return history.join(_user_names(db), "user_id").selectExpr(
        "user_id AS id", "first_name", "last_name", "movie", "user_rate", "movie_rate"
    )


def director_filmography(db: Database, director_id: Key = ALL) -> DataFrame:
    """Return a director's movies with their producer, watch count and rating."""
    movies = _get_movies_by_key(db, "director_id", director_id, "attendee", "rate")
    return _with_director_and_producer(db, movies).selectExpr(
        "director_id AS id",
        "director_first_name AS first_name",
        "director_last_name AS last_name",
        "name AS movie",
        "producer",
        "attendee AS audiences",
        "rate",
    )


def actor_filmography(db: Database, actor_id: Key = ALL) -> DataFrame:
    """Return an actor's credits with each movie's director, producer and rating."""
    actors = db.keyed("actor", "actor_id", "first_name", "last_name")
    credits = _filter_by_key(db["movie_actor"], "actor_id", actor_id)
    rated_movies = movies_with(
        db, "rate", needed=_ids_if_keyed(credits, "movie_id", actor_id)
    )
    movies = _with_director_and_producer(db, rated_movies).withColumnRenamed(
        "id", "movie_id"
    )
    return lookup_join(credits.join(actors, "actor_id"), movies, "movie_id").selectExpr(
        "actor_id AS id",
        "first_name AS actor_first_name",
        "last_name AS actor_last_name",
        "name AS movie",
        "director_first_name",
        "director_last_name",
        "producer",
        "rate",
    )


def producer_catalog(db: Database, producer_id: Key = ALL) -> DataFrame:
    """Return a producer's movies with their ratings."""
    movies = _get_movies_by_key(db, "producer_id", producer_id, "rate")
    producers = _filter_by_key(_producer_names(db), "producer_id", producer_id)
    return lookup_join(movies, producers, "producer_id").selectExpr(
        "producer_id AS id", "producer AS name", "name AS movie", "rate"
    )


def genre_catalog(db: Database, genre: Key = ALL) -> DataFrame:
    """Return a genre's movies with their ratings. Movies with a null genre are excluded."""
    movies = _get_movies_by_key(db, "genre", genre, "rate").filter("genre IS NOT NULL")
    return movies.selectExpr("genre", "name AS movie", "rate")


def favorite_genre(db: Database, user_id: Key = ALL) -> DataFrame:
    """Return a user's most watched genre. Null counts as a genre and can rank first."""
    favorites = most_watched_genre(
        genre_counts(_get_watch_frames(db, "user_id", user_id), db)
    )
    return favorites.join(_user_names(db), "user_id").selectExpr(
        "user_id AS id", "first_name", "last_name", "genre", "genre_count"
    )


def popular_us_movies(
    db: Database, min_attendee: int = 5, country: str = "USA"
) -> DataFrame:
    """Return movies by producers in `country` that were watched at least `min_attendee` times."""
    producers = (
        db["producer"]
        .filter(F.col("country") == country)
        .selectExpr("id AS producer_id")
    )
    popular = movies_with(db, "attendee").filter(F.col("attendee") >= min_attendee)
    return lookup_join(popular, producers, "producer_id", "left_semi").selectExpr(
        "name AS movie", "attendee"
    )


def acclaimed_movies(db: Database, min_rate: float = ACCLAIMED_RATE) -> DataFrame:
    """Return movies whose rounded rating is at least `min_rate`, with their directors."""
    acclaimed = movies_with(db, "rate").filter(F.col("rate") >= min_rate)
    directors = db.keyed("director", "director_id", "first_name", "last_name")
    return lookup_join(acclaimed, directors, "director_id").selectExpr(
        "first_name", "last_name", "name AS movie", "rate"
    )


def actor_cohort_hits(
    db: Database, min_rate: float = 6.0, min_credits: int = 2, age_limit: int = 30
) -> DataFrame:
    """Return actors in two cohorts with at least `min_credits` credits in well-rated movies.

    The cohorts are gender false with age >= `age_limit`, and gender true with age <= `age_limit`.
    """
    well_rated = (
        movies_with(db, "rate")
        .filter(F.col("rate") >= min_rate)
        .selectExpr("id AS movie_id")
    )
    counts = (
        lookup_join(db["movie_actor"], well_rated, "movie_id", "left_semi")
        .groupBy(F.expr("actor_id AS id"))
        .agg(F.expr("count(1) AS movies_above_6"))
        .filter(F.col("movies_above_6") >= min_credits)
    )
    age, gender = F.col("age"), F.col("gender")
    cohorts = db["actor"].filter(
        (~gender & (age >= age_limit)) | (gender & (age <= age_limit))
    )
    return cohorts.drop("bio").join(counts, "id")


def generous_raters(
    db: Database, min_score: int = 7, min_ratings: int = 2
) -> DataFrame:
    """Return users who gave `min_score` or more at least `min_ratings` times, including duplicates."""
    counts = (
        db["movie_rate"]
        .filter(F.col("rate") >= min_score)
        .groupBy(F.expr("user_id AS id"))
        .agg(F.expr("count(1) AS rates_above_7"))
        .filter(F.col("rates_above_7") >= min_ratings)
    )
    return db["users"].select("id", "first_name", "last_name").join(counts, "id")


def well_attended_movies(db: Database) -> DataFrame:
    """Return movies whose watch count is at least the mean of all movies, highest rated first."""
    threshold = movies_with(db, "attendee").agg(mean_ceiling("attendee")).scalar()
    well_attended = movies_with(db, "attendee", "rate").filter(
        F.col("attendee") >= threshold
    )
    ranked = with_rank(well_attended, "rate")
    return ranked.select("id", "name", "rate", "attendee", "place").orderBy(
        F.desc("rate"), "id"
    )


def top_movie_genres(db: Database, n: int = 3) -> DataFrame:
    """Return the genre and watch count of the `n` most watched movies. Ties go to the lower id."""
    order = [F.desc("attendee"), F.asc("id")]
    top_movies = movies_with(db, "attendee").orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order))
    return top_movies.select(rank.alias("place"), "genre", "attendee")


def cast_outrates_director(db: Database) -> DataFrame:
    """Return movies whose cast has a strictly higher mean rating than their director.

    The director's mean is taken over their movies, and the cast's over every credit of its
    distinct actors. Pre-aggregating sums and counts per actor gives that pooled mean in time
    linear in the number of credits, without joining a movie to its actors' other movies.
    """
    movies = movies_with(db, "rate").withColumn("tenths", to_tenths("rate"))
    director_totals = (
        movies.groupBy("director_id")
        .agg(
            F.expr("sum(tenths) AS director_sum"), F.expr("count(1) AS director_count")
        )
        .join(db.keyed("director", "director_id"), "director_id", "left_semi")
    )
    actor_totals = (
        lookup_join(
            db["movie_actor"], movies.selectExpr("id AS movie_id", "tenths"), "movie_id"
        )
        .groupBy("actor_id")
        .agg(F.expr("sum(tenths) AS actor_sum"), F.expr("count(1) AS actor_count"))
    )
    cast_totals = (
        lookup_join(db["movie_actor"].distinct(), actor_totals, "actor_id")
        .groupBy(F.expr("movie_id AS id"))
        .agg(
            F.expr("sum(actor_sum) AS cast_sum"),
            F.expr("sum(actor_count) AS cast_count"),
        )
    )
    return (
        lookup_join(db["movie"].join(cast_totals, "id"), director_totals, "director_id")
        .filter(
            mean_is_below("director_sum", "director_count", "cast_sum", "cast_count")
        )
        .select("id", "name")
    )


REPORTS = (
    movie_viewers,
    watch_history,
    rated_history,
    director_filmography,
    actor_filmography,
    producer_catalog,
    genre_catalog,
    favorite_genre,
    popular_us_movies,
    acclaimed_movies,
    actor_cohort_hits,
    generous_raters,
    well_attended_movies,
    top_movie_genres,
    cast_outrates_director,
)


def group_by_user_and_genre(
    watches: DataFrame | list[DataFrame], db: Database
) -> GroupedData:
    """Group watches of known movies, given as one DataFrame or a list, by `user_id` and `genre`.

    Partial aggregation in the task that joins a hot movie key would hold one group per viewer. To
    avoid that, rows stream through the join and are grouped after repartitioning by user. The
    partition count scales with the input, so more watches mean more tasks rather than larger ones.
    """
    watch_dfs = watches if isinstance(watches, list) else [watches]
    genres = hint_hash_join(db.keyed("movie", "movie_id", "genre"))
    with_genre = union_all(df.join(genres, "movie_id") for df in watch_dfs)
    return dealt_by(with_genre, "user_id", union_all(watch_dfs)).groupBy(
        "user_id", "genre"
    )


def genre_counts(watches: DataFrame | list[DataFrame], db: Database) -> DataFrame:
    """Count watches of known movies by `user_id` and `genre`, as `genre_count`."""
    return group_by_user_and_genre(watches, db).agg(F.expr("count(1) AS genre_count"))


def most_watched_genre(counts: DataFrame) -> DataFrame:
    """Return each user's row with the highest `genre_count`, breaking ties by genre, nulls last."""
    return top_n_per_group(
        counts, "user_id", "genre_count DESC, genre NULLS LAST", 1
    ).drop("place")


def _filter_by_key(df: DataFrame, column: str, key: Key) -> DataFrame:
    return (
        df if isinstance(key, KeySelector) else df.filter(F.col(column) == F.lit(key))
    )


def _get_watch_frames(db: Database, column: str, key: Key) -> list[DataFrame]:
    return (
        db.pieces("user_movie")
        if key is EACH
        else [_filter_by_key(db["user_movie"], column, key)]
    )


def _ids_if_keyed(df: DataFrame, column: str, key: Key) -> DataFrame | None:
    return None if isinstance(key, KeySelector) else df.select(column)


def _get_movies_by_key(db: Database, column: str, key: Key, *totals: str) -> DataFrame:
    ids = _ids_if_keyed(_filter_by_key(db["movie"], column, key), "id", key)
    return _filter_by_key(movies_with(db, *totals, needed=ids), column, key)


def _user_names(db: Database) -> DataFrame:
    return db.keyed("users", "user_id", "first_name", "last_name")


def _producer_names(db: Database) -> DataFrame:
    return db.keyed("producer", "producer_id", "name AS producer")


def _named_watches(db: Database, column: str, key: Key) -> DataFrame:
    if NAMED_WATCHES in db:
        return _filter_by_key(
            db[NAMED_WATCHES], "id" if column == "user_id" else column, key
        )
    lookups = {
        "movie_id": db.keyed("movie", "movie_id", "name AS movie"),
        "user_id": _user_names(db),
    }
    first_key, last_key = (
        reversed(lookups) if key is EACH and column == "movie_id" else lookups
    )
    joined = union_all(
        df.join(lookups[first_key], first_key)
        for df in _get_watch_frames(db, column, key)
    )
    return joined.join(lookups[last_key], last_key).selectExpr(
        "movie_id", "user_id AS id", "first_name", "last_name", "movie"
    )


def _with_director_and_producer(db: Database, movies: DataFrame) -> DataFrame:
    directors = db.keyed(
        "director",
        "director_id",
        "first_name AS director_first_name",
        "last_name AS director_last_name",
    )
    return movies.join(directors, "director_id").join(
        _producer_names(db), "producer_id"
    )
