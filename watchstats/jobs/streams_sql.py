"""DuckDB reference queries for the output of the streaming jobs after all input is processed."""

from watchstats.jobs.loads_sql import VALIDATED_USERS
from watchstats.jobs.shared_sql import (
    FILMS,
    LOADED_ACTIVITY,
    MOVIE_WATCHES,
    rounded_mean,
)

ACTIVITY_LOG = """
SELECT user_id, movie_id, 'watch' AS actions, DATE '2024-02-01' AS log_date FROM user_movie
UNION ALL SELECT user_id, movie_id, 'rate', DATE '2024-02-01' FROM movie_rate"""

WATCHED_AND_RATED = """
SELECT DISTINCT user_id, movie_id, rate AS user_rate
FROM movie_rate SEMI JOIN user_movie USING (user_id, movie_id)"""

WATCH_COUNTS = "SELECT movie_id, count(*) AS attendee FROM user_movie GROUP BY movie_id"

MEAN_RATINGS = f"""
SELECT movie_id, count(*) AS ratings, {rounded_mean("r.rate")} AS rate
FROM movie_rate r GROUP BY movie_id"""

TOP_MOVIES = f"""
WITH {FILMS}
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY attendee DESC, id)::INT AS place,
       id AS movie_id, attendee,
       [1, 2, 3][row_number() OVER (ORDER BY attendee DESC, id)] AS overall_place
FROM films WHERE attendee > 0 QUALIFY place <= 3"""

FAVORITE_GENRES = f"""
WITH {MOVIE_WATCHES}
SELECT user_id, genre, count(*) AS genre_count,
       sum(count(*)) OVER (PARTITION BY user_id)::BIGINT AS watches
FROM movie_watches WHERE user_id IN (SELECT id FROM users) GROUP BY user_id, genre
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY genre_count DESC, genre NULLS LAST) = 1"""

DAILY_GENRE_WATCHES = f"""
WITH {MOVIE_WATCHES}
SELECT watch_date, genre, count(*) AS watches, sum(seen_min)::BIGINT AS minutes
FROM movie_watches GROUP BY watch_date, genre"""

ACCEPTED_SIGNUPS = f"""
SELECT id, seq, first_name, last_name, age, email, gender
FROM ({VALIDATED_USERS}) WHERE rule IS NULL"""

EDITED_USERS = """
WITH edits AS (
    SELECT seq, user_id, first_name, last_name, age FROM user_calls
    WHERE kind = 'patch_user' AND email IS NULL AND coalesce(age, 1) > 0
      AND coalesce(greatest(length(first_name), length(last_name)), 0) <= 100
    UNION ALL
    SELECT seq, user_id, first_name, NULL, NULL FROM user_calls
    WHERE kind = 'rename_user' AND length(first_name) <= 100)
SELECT id,
       coalesce(arg_max(e.first_name, seq), u.first_name) AS first_name,
       coalesce(arg_max(e.last_name, seq), u.last_name) AS last_name,
       coalesce(arg_max(e.age, seq), u.age) AS age,
       max(seq) AS last_seq
FROM users u LEFT JOIN edits e ON user_id = id GROUP BY id, u.first_name, u.last_name, u.age"""

INGESTED_TOTALS = f"""
WITH {LOADED_ACTIVITY}
SELECT id, attendee, rate, (SELECT count(*) FROM new_log WHERE movie_id = id) AS logged
FROM later_films"""
