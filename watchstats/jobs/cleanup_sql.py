"""DuckDB reference queries for the cleanup jobs."""

from watchstats.jobs.shared_sql import FILMS, movies_with_totals
from watchstats.schema import EXPORTED_TABLES

_NAME_LENGTH_VIOLATION = "length(first_name) > 100 OR length(last_name) > 100"
_PERSON_LENGTH_VIOLATION = f"{_NAME_LENGTH_VIOLATION} OR length(bio) > 500"
_MOVIE_LENGTH_VIOLATION = (
    "length(name) > 100 OR length(genre) > 100 OR length(summary) > 500"
)


def _build_validation_ctes(
    table: str, length: str = "false", domain: str = "false", **foreign_keys: str
) -> str:
    def build_orphan_check(prefix: str) -> str:
        conditions = [
            f"{column} NOT IN (SELECT id FROM {prefix}{parent})"
            for column, parent in foreign_keys.items()
        ]
        return " OR ".join(conditions) or "false"

    return f"""judged_{table} AS (
        SELECT *, CASE WHEN {length} THEN 'length' WHEN {domain} THEN 'domain'
                       WHEN {build_orphan_check("")} THEN 'reference' WHEN {build_orphan_check("kept_")} THEN 'cascade'
                       ELSE 'kept' END AS outcome
        FROM {table}),
    kept_{table} AS (FROM judged_{table} WHERE outcome = 'kept')"""


_OUTCOMES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, outcome FROM judged_{table}"
    for table in EXPORTED_TABLES
)

REPAIR_OUTCOMES = f"""
WITH checked_users AS (
    SELECT *, CASE WHEN {_NAME_LENGTH_VIOLATION} OR length(email) > 100 THEN 'length'
                   WHEN age < 1 THEN 'domain' END AS fault
    FROM users),
judged_users AS (
    SELECT *, coalesce(fault, if(id > min(id) OVER (PARTITION BY email, fault), 'unique', 'kept'))
                  AS outcome
    FROM checked_users),
kept_users AS (FROM judged_users WHERE outcome = 'kept'),
{_build_validation_ctes("director", _PERSON_LENGTH_VIOLATION, "age < 1")},
{_build_validation_ctes("actor", _PERSON_LENGTH_VIOLATION, "age < 1")},
{_build_validation_ctes("producer", "length(name) > 100 OR length(country) > 100")},
{_build_validation_ctes("movie", _MOVIE_LENGTH_VIOLATION, "duration < 1", director_id="director", producer_id="producer")},
{_build_validation_ctes("movie_actor", movie_id="movie", actor_id="actor")},
{_build_validation_ctes("user_movie", domain="seen_min < 1", user_id="users", movie_id="movie")},
{_build_validation_ctes("movie_rate", domain="rate < 0 OR rate > 10", user_id="users", movie_id="movie")},
{movies_with_totals("films", "kept_movie", "kept_user_movie", "kept_movie_rate")}
SELECT *
FROM (SELECT table_name, outcome, count(*) AS row_count FROM ({_OUTCOMES}) GROUP BY ALL)
LEFT JOIN (SELECT 'movie' AS table_name, 'kept' AS outcome,
                  sum(attendee)::BIGINT AS attendee_total, sum(rate) AS rate_total
           FROM films) USING (table_name, outcome)"""

TOTALS_AFTER_ERASURE = f"""
WITH {FILMS},
dormant AS (
    SELECT id FROM users
    WHERE is_subscribed = false AND NOT EXISTS (
        FROM user_movie
        WHERE user_id = users.id AND (watch_date IS NULL OR watch_date >= DATE '2023-02-01'))),
watches AS (FROM user_movie WHERE user_id NOT IN (FROM dormant)),
ratings AS (FROM movie_rate WHERE user_id NOT IN (FROM dormant)),
{movies_with_totals("later_films", "movie", "watches", "ratings")}
SELECT id, films.attendee AS old_attendee, films.rate AS old_rate,
       later_films.attendee, later_films.rate,
       later_films.attendee + (SELECT count(*) FROM ratings WHERE movie_id = films.id) AS logged
FROM films JOIN later_films USING (id)"""
