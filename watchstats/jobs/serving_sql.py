"""DuckDB reference queries for the report serving jobs."""

from watchstats.jobs import loads_sql, reports_sql
from watchstats.schema import get_exported_fields

# Maps each parameterized report to (query, key column, rating column, count column).
_REPORTS = {
    "movie_viewers": (reports_sql.MOVIE_VIEWERS, "movie_id", "NULL", "NULL"),
    "watch_history": (reports_sql.WATCH_HISTORY, "id", "NULL", "NULL"),
    "rated_history": (reports_sql.RATED_HISTORY, "id", "movie_rate", "NULL"),
    "director_filmography": (
        reports_sql.DIRECTOR_FILMOGRAPHY,
        "id",
        "rate",
        "audiences",
    ),
    "actor_filmography": (reports_sql.ACTOR_FILMOGRAPHY, "id", "rate", "NULL"),
    "producer_catalog": (reports_sql.PRODUCER_CATALOG, "id", "rate", "NULL"),
    "genre_catalog": (reports_sql.GENRE_CATALOG, "genre", "rate", "NULL"),
    "favorite_genre": (reports_sql.FAVORITE_GENRE, "id", "NULL", "genre_count"),
}

# Maps each table to the subquery or CTE with its incoming rows, including rejected ones.
_INCOMING = {
    "users": f"({loads_sql.VALIDATED_USERS})",
    "director": f"({loads_sql.VALIDATED_DIRECTORS})",
    "actor": f"({loads_sql.VALIDATED_ACTORS})",
    "producer": f"({loads_sql.VALIDATED_PRODUCERS})",
    "movie": "movie_rows",
    "movie_actor": "credit_rows",
    "user_movie": "watch_rows",
    "movie_rate": "rating_rows",
}


def _build_loaded_table_cte(table: str) -> str:
    columns = ", ".join(field.name for field in get_exported_fields(table))
    accepted_sql = f"SELECT {columns} FROM {_INCOMING[table]} WHERE rule IS NULL"
    return f"loaded_{table} AS MATERIALIZED (SELECT {columns} FROM {table} UNION ALL {accepted_sql})"


REPORT_TOTALS = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS report, {key_column}::VARCHAR AS argument, count(*) AS row_count,
               sum({rating_column})::DOUBLE AS rate_total, sum({count_column})::BIGINT AS count_total
        FROM ({query}) GROUP BY ALL"""
    for name, (query, key_column, rating_column, count_column) in _REPORTS.items()
)

REPORT_TOTALS_BEFORE_AND_AFTER_LOAD = f"""
WITH {loads_sql.FULL_LOAD_CTES}, {", ".join(map(_build_loaded_table_cte, _INCOMING))}
SELECT 'before' AS state, * FROM ({REPORT_TOTALS})
UNION ALL SELECT 'after', * FROM (
    WITH {", ".join(f"{table} AS (FROM loaded_{table})" for table in _INCOMING)} {REPORT_TOTALS})"""
