"""The standard reports over a folder: one at a time, through SQL, or published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from watchstats.jobs import resolve_output_folder
from watchstats.operators import reports, table_functions
from watchstats.operators.reports import ALL, NAMED_WATCHES, REPORTS, Key
from watchstats.operators.totals import movies_with
from watchstats.plans.concurrency import map_together
from watchstats.plans.joins import union_all
from watchstats.plans.staging import stage
from watchstats.schema import MOVIE_AGGREGATE_COLUMNS
from watchstats.sources.files import Location, publish
from watchstats.sources.store import open_database


def movie_viewers(spark: SparkSession, source: str, movie_id: Key = ALL) -> DataFrame:
    """Who watched each movie, or one movie."""
    return reports.movie_viewers(open_database(spark, source), movie_id)


def watch_history(spark: SparkSession, source: str, user_id: Key = ALL) -> DataFrame:
    """What each user, or one user, watched."""
    return reports.watch_history(open_database(spark, source), user_id)


def rated_history(spark: SparkSession, source: str, user_id: Key = ALL) -> DataFrame:
    """The movies that a user both watched and rated, with their score and the movie's rate."""
    return reports.rated_history(open_database(spark, source), user_id)


def director_filmography(
    spark: SparkSession, source: str, director_id: Key = ALL
) -> DataFrame:
    """A director's movies with producer, watch count and rate."""
    return reports.director_filmography(open_database(spark, source), director_id)


def actor_filmography(
    spark: SparkSession, source: str, actor_id: Key = ALL
) -> DataFrame:
    """An actor's credits with director, producer and rate."""
    return reports.actor_filmography(open_database(spark, source), actor_id)


def producer_catalog(
    spark: SparkSession, source: str, producer_id: Key = ALL
) -> DataFrame:
    """A producer's movies with their rates."""
    return reports.producer_catalog(open_database(spark, source), producer_id)


def genre_catalog(spark: SparkSession, source: str, genre: Key = ALL) -> DataFrame:
    """A genre's movies with their rates."""
    return reports.genre_catalog(open_database(spark, source), genre)


def favorite_genre(spark: SparkSession, source: str, user_id: Key = ALL) -> DataFrame:
    """The genre that a user watched most often."""
    return reports.favorite_genre(open_database(spark, source), user_id)


def popular_us_movies(spark: SparkSession, source: str) -> DataFrame:
    """Movies by producers in the USA with at least five watches."""
    return reports.popular_us_movies(open_database(spark, source))


def acclaimed_movies(spark: SparkSession, source: str) -> DataFrame:
    """Movies rated 7.0 or more, with their directors."""
    return reports.acclaimed_movies(open_database(spark, source))


def actor_cohort_hits(spark: SparkSession, source: str) -> DataFrame:
    """Actors of two age and gender cohorts with two or more credits in movies rated 6.0 or more."""
    return reports.actor_cohort_hits(open_database(spark, source))


def generous_raters(spark: SparkSession, source: str) -> DataFrame:
    """Users who gave a 7 or better at least twice."""
    return reports.generous_raters(open_database(spark, source))


def well_attended_movies(spark: SparkSession, source: str) -> DataFrame:
    """Movies with at least the mean number of watches, best rated first."""
    return reports.well_attended_movies(open_database(spark, source))


def top_movie_genres(spark: SparkSession, source: str) -> DataFrame:
    """Genre and watch count of the three most watched movies."""
    return reports.top_movie_genres(open_database(spark, source))


def cast_outrates_director(spark: SparkSession, source: str) -> DataFrame:
    """Movies whose cast has a better rating record than their director."""
    return reports.cast_outrates_director(open_database(spark, source))


def register_reports(spark: SparkSession, source: str) -> DataFrame:
    """Make the reports callable in SQL, and sum up every producer's catalog through one call."""
    db = open_database(spark, source)
    table_functions.register_reports(db)
    return spark.sql(
        """
        -- Grouping by the joined column itself would keep Spark from splitting a hot producer.
        SELECT max(p.id) AS id, p.name, count(1) AS movies, max(c.rate) AS best_rate
        FROM {producer} AS p, LATERAL producer_catalog(p.id) AS c
        GROUP BY ~p.id, p.name
        """,
        producer=db["producer"],
    )


def publish_reports(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all reports from one state of the tables, each as plain Parquet in `<output>/<report>`.

    A folder appears only when it is complete, so a rerun adds those that a stopped run left out.
    Nothing is ever deleted: if a folder holds other rows, this raises `FileExistsError` before it
    writes any, and the new edition needs an `output` of its own. Returns the row counts.
    """
    output, db = resolve_output_folder(spark, output).rstrip("/"), open_database(
        spark, source
    )
    db = db.put(movie=stage(movies_with(db, *MOVIE_AGGREGATE_COLUMNS).drop("summary")))
    edition = {report.__name__: report(db) for report in REPORTS}
    present = [name for name in edition if Location(spark, f"{output}/{name}").exists()]

    def published(name: str) -> DataFrame:
        return spark.read.schema(edition[name].schema).parquet(f"{output}/{name}")

    def confirm(name: str) -> None:
        if _checksum(published(name)) != _checksum(edition[name]):
            raise FileExistsError(f"{output}/{name} holds another edition")

    def complete(name: str) -> None:
        if name not in present:
            publish(edition[name], output, name, compression="zstd")

    map_together(spark, confirm, present)
    map_together(spark, complete, [name for name in edition if name != "watch_history"])
    # The two largest reports name the same watches, so the second takes them from the first.
    named = db.put(**{NAMED_WATCHES: published("movie_viewers")})
    edition["watch_history"] = reports.watch_history(named)
    complete("watch_history")
    return union_all(
        published(name).selectExpr(f"'{name}' AS report", "count(1) AS row_count")
        for name in edition
    )


def _checksum(rows: DataFrame) -> Row:
    """What equal bags of rows have in common, in any order, without shuffling them."""
    return rows.selectExpr(
        "count(1)", "sum(xxhash64(to_json(struct(*)))::decimal(20))"
    ).first()
