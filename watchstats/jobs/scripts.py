"""Convert SQL scripts of procedure calls into input feeds for the load jobs."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from watchstats.jobs import resolve_separate_output_folder
from watchstats.plans.concurrency import map_together
from watchstats.plans.joins import union_all
from watchstats.plans.ordering import running_totals
from watchstats.schema import FEEDS
from watchstats.sources.call_files import QUARANTINE
from watchstats.sources.call_scripts import PROCEDURES, read_call_scripts
from watchstats.sources.files import Location, publish
from watchstats.sources.tables import read_feeds

# Argument columns in output order: people, then producers and movies, then casts, watches and ratings.
_ARGUMENTS = (
    """first_name last_name bio age email gender name country release_date summary
    director_id producer_id genre duration movie_id actor_ids user_id movie_ids seen_mins
    watch_dates rates""".split()
)


def import_call_scripts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Parse a folder of SQL scripts of procedure calls into the four call tables, ready to load.

    Scripts have no timestamps, so calls are dated `as_of` (default: now). Unparseable text goes to
    `<output>/quarantine`. Raises `FileExistsError` if any of the five output folders exists.
    Returns each call with its procedure name, row number within that procedure and arguments.
    """
    output = resolve_separate_output_folder(spark, source, output).rstrip("/")
    folders = {feed: f"{feed}.parquet" for feed in FEEDS} | {QUARANTINE: QUARANTINE}
    if existing_folders := Location(spark, output).names(
        f"{{{','.join(folders.values())}}}"
    ):
        raise FileExistsError(f"{output} already holds {', '.join(existing_folders)}")
    called_at = datetime.combine(as_of, time(), UTC) if as_of else datetime.now(UTC)
    feeds, malformed_calls = read_call_scripts(spark, source, called_at)
    tables = feeds | {QUARANTINE: malformed_calls}
    map_together(
        spark, lambda name: publish(tables[name], output, folders[name]), folders
    )
    return _number_calls_by_procedure(read_feeds(spark, output, *FEEDS))


def _number_calls_by_procedure(feeds: dict[str, DataFrame]) -> DataFrame:
    def select_calls(procedure: str) -> DataFrame:
        spec = PROCEDURES[procedure]
        procedure_calls = feeds[spec.feed].filter(
            f"kind = '{spec.kind}'" if spec.kind else "true"
        )
        return procedure_calls.selectExpr(
            f"'{procedure}' AS procedure_name", "seq", *spec.arguments
        )

    calls = union_all(map(select_calls, PROCEDURES), fill=True)
    numbered_calls = running_totals(calls, "procedure_name", ["seq"], {"call_no": "1"})
    return numbered_calls.select("procedure_name", "call_no", *_ARGUMENTS)
