"""DuckDB reference queries for the load jobs."""

from watchstats.jobs.shared_sql import (
    ALL_RATINGS,
    ALL_WATCHES,
    CALL_DAY,
    FILMS,
    LOADED_ACTIVITY,
    bad_date,
    build_rating_validation_ctes,
    build_watch_validation_ctes,
    movies_with_totals,
    parse_date,
)


def build_new_id_expr(table: str) -> str:
    """Build an expression that assigns ids in `seq` order, starting after the table's maximum id."""
    return f"(SELECT coalesce(max(id), 0) FROM {table}) + row_number() OVER (ORDER BY seq) AS id"


def _build_people_validation(table: str) -> str:
    return f"""
    SELECT seq, {build_new_id_expr(table)}, first_name, last_name, bio, age, gender,
           CASE WHEN length(first_name) > 100 OR length(last_name) > 100 OR length(bio) > 500
                     THEN 'length'
                WHEN first_name IS NULL OR last_name IS NULL THEN 'not_null'
                WHEN age < 1 THEN 'domain' END AS rule
    FROM catalog_calls WHERE kind = 'add_{table}'"""


def _build_movie_validation(director_table: str, producer_table: str) -> str:
    return f"""
    SELECT seq, {build_new_id_expr("movie")}, name, {parse_date("c.release_date")} AS release_date, summary,
           director_id, producer_id, genre, duration, 0::BIGINT AS attendee, 0::DOUBLE AS rate,
           CASE WHEN {bad_date("c.release_date")} THEN 'bad_date'
                WHEN length(name) > 100 OR length(genre) > 100 OR length(summary) > 500
                     THEN 'length'
                WHEN name IS NULL OR director_id IS NULL OR producer_id IS NULL
                     OR duration IS NULL THEN 'not_null'
                WHEN duration < 1 THEN 'domain'
                WHEN director_id NOT IN (SELECT id FROM {director_table})
                  OR producer_id NOT IN (SELECT id FROM {producer_table}) THEN 'reference' END AS rule
    FROM catalog_calls c WHERE kind = 'add_movie'"""


def _build_cast_validation(movie_table: str, actor_table: str) -> str:
    return f"""
    SELECT seq, pos::INT AS pos, movie_id, actor_ids[pos] AS actor_id,
           arg_min(CASE WHEN movie_id IS NULL OR actor_id IS NULL THEN 'not_null'
                        WHEN movie_id NOT IN (SELECT id FROM {movie_table})
                          OR actor_id NOT IN (SELECT id FROM {actor_table}) THEN 'reference' END,
                   pos) OVER (PARTITION BY seq) AS rule
    FROM catalog_calls, unnest(coalesce(generate_series(1, len(actor_ids)), [0])) p(pos)
    WHERE kind = 'add_cast'"""


def _union_stored_and_accepted(
    table: str, validation_sql: str, columns: str = "id"
) -> str:
    accepted_sql = f"SELECT {columns} FROM ({validation_sql}) WHERE rule IS NULL"
    return f"all_{table} AS (SELECT {columns} FROM {table} UNION ALL {accepted_sql})"


VALIDATED_USERS = f"""
WITH checked AS (
    SELECT seq, {build_new_id_expr("users")}, first_name, last_name, age, email, false AS is_subscribed,
           NULL::DATE AS subscription_date, gender,
           CASE WHEN greatest(length(first_name), length(last_name), length(email)) > 100
                     THEN 'length'
                WHEN first_name IS NULL OR last_name IS NULL OR email IS NULL THEN 'not_null'
                WHEN age < 1 THEN 'domain' END AS fault
    FROM user_calls WHERE kind = 'add_user')
SELECT * EXCLUDE (fault),
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN email IN (SELECT email FROM users)
              OR seq > min(seq) OVER (PARTITION BY email, fault) THEN 'unique' END AS rule
FROM checked"""

VALIDATED_DIRECTORS = _build_people_validation("director")

VALIDATED_ACTORS = _build_people_validation("actor")

VALIDATED_PRODUCERS = f"""
SELECT seq, {build_new_id_expr("producer")}, name, country,
       CASE WHEN length(name) > 100 OR length(country) > 100 THEN 'length'
            WHEN name IS NULL THEN 'not_null' END AS rule
FROM catalog_calls WHERE kind = 'add_producer'"""

VALIDATED_MOVIES = _build_movie_validation("director", "producer")

VALIDATED_CASTS = _build_cast_validation("movie", "actor")

VALIDATED_WATCHES = f"""
WITH {build_watch_validation_ctes()}
SELECT seq, pos, user_id, movie_id, seen_min, watch_date, rule FROM watch_rows"""

VALIDATED_RATINGS = f"""
WITH {build_rating_validation_ctes()}
SELECT seq, pos, user_id, movie_id, rate, rule FROM rating_rows"""

FULL_LOAD_CTES = f"""
{_union_stored_and_accepted("users", VALIDATED_USERS)},
{_union_stored_and_accepted("director", VALIDATED_DIRECTORS)},
{_union_stored_and_accepted("actor", VALIDATED_ACTORS)},
{_union_stored_and_accepted("producer", VALIDATED_PRODUCERS)},
movie_rows AS ({_build_movie_validation("all_director", "all_producer")}),
{_union_stored_and_accepted("movie", "FROM movie_rows", "id, name, release_date")},
credit_rows AS ({_build_cast_validation("all_movie", "all_actor")}),
{build_watch_validation_ctes("all_users", "all_movie")},
{build_rating_validation_ctes("all_users", "all_movie")}"""

REJECTS_BY_RULE = f"""
WITH {FULL_LOAD_CTES}
SELECT table_name, rule, count(*) AS rows, count(DISTINCT seq) AS calls, min(seq) AS first_seq
FROM (SELECT 'users' AS table_name, seq, rule FROM ({VALIDATED_USERS})
      UNION ALL SELECT 'director', seq, rule FROM ({VALIDATED_DIRECTORS})
      UNION ALL SELECT 'actor', seq, rule FROM ({VALIDATED_ACTORS})
      UNION ALL SELECT 'producer', seq, rule FROM ({VALIDATED_PRODUCERS})
      UNION ALL SELECT 'movie', seq, rule FROM movie_rows
      UNION ALL SELECT 'movie_actor', seq, rule FROM credit_rows
      UNION ALL SELECT 'user_movie', seq, rule FROM watch_rows
      UNION ALL SELECT 'movie_rate', seq, rule FROM rating_rows)
WHERE rule IS NOT NULL GROUP BY ALL"""

LOADED_MOVIES = f"""
WITH {FULL_LOAD_CTES},
new_credits AS (FROM credit_rows WHERE rule IS NULL),
{movies_with_totals("films", "all_movie", ALL_WATCHES, ALL_RATINGS)}
SELECT id, name, release_date,
       (SELECT count(*) FROM movie_actor WHERE movie_id = films.id)
         + (SELECT count(*) FROM new_credits WHERE movie_id = films.id) AS credits,
       attendee, rate,
       (SELECT count(*) FROM new_watches WHERE movie_id = films.id)
         + (SELECT count(*) FROM new_ratings WHERE movie_id = films.id) AS logged
FROM films"""

STORE_SIZES = f"""
WITH {FILMS}
SELECT 'movie' AS table_name, count(*) AS row_count,
       coalesce(sum(attendee), 0)::BIGINT AS attendee_total, coalesce(sum(rate), 0) AS rate_total
FROM films
UNION ALL SELECT 'users', count(*), NULL, NULL FROM users
UNION ALL SELECT 'director', count(*), NULL, NULL FROM director
UNION ALL SELECT 'actor', count(*), NULL, NULL FROM actor
UNION ALL SELECT 'producer', count(*), NULL, NULL FROM producer
UNION ALL SELECT 'movie_actor', count(*), NULL, NULL FROM movie_actor
UNION ALL SELECT 'user_movie', count(*), NULL, NULL FROM user_movie
UNION ALL SELECT 'movie_rate', count(*), NULL, NULL FROM movie_rate
UNION ALL SELECT 'user_log', count(*) + (SELECT count(*) FROM movie_rate), NULL, NULL
FROM user_movie"""

RENAMED_USERS = """
SELECT id, arg_max(c.first_name, seq) AS first_name, users.last_name, users.age, users.email
FROM users JOIN user_calls c ON user_id = id
WHERE kind = 'rename_user' AND length(c.first_name) <= 100
GROUP BY ALL"""

WATCH_LOG = f"""
WITH {build_watch_validation_ctes()}
SELECT user_id, movie_id, 'watch' AS actions, log_date FROM new_watches"""

RATING_LOG = f"""
WITH {build_rating_validation_ctes()}
SELECT user_id, movie_id, 'rate' AS actions, log_date FROM new_ratings"""

ATTENDANCE_CHANGES = f"""
WITH {LOADED_ACTIVITY}
SELECT id, films.attendee AS old_attendee, later_films.attendee
FROM films JOIN later_films USING (id)"""

RATE_CHANGES = f"""
WITH {LOADED_ACTIVITY}
SELECT id, films.rate AS old_rate,
       (SELECT count(*) FROM new_ratings WHERE movie_id = films.id) AS new_ratings, later_films.rate
FROM films JOIN later_films USING (id)"""

WEEKLY_CONTROL_TOTALS = f"""
WITH {LOADED_ACTIVITY},
days AS (SELECT {CALL_DAY} AS day FROM watch_calls UNION SELECT {CALL_DAY} FROM rating_calls),
weeks AS (
    SELECT date_trunc('week', day)::DATE AS week_start,
           count(*) FILTER (actions = 'watch') AS watch_logs,
           count(*) FILTER (actions = 'rate') AS rate_logs
    FROM days LEFT JOIN new_log ON log_date = day GROUP BY ALL)
SELECT *,
       ((SELECT count(*) FROM user_movie) + sum(watch_logs) OVER so_far)::BIGINT AS watch_rows,
       ((SELECT count(*) FROM movie_rate) + sum(rate_logs) OVER so_far)::BIGINT AS rating_rows,
       ((SELECT coalesce(sum(attendee), 0) FROM films) + sum(watch_logs) OVER so_far)::BIGINT
           AS attendee_total
FROM weeks WINDOW so_far AS (ORDER BY week_start)"""
