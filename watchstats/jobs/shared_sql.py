"""DuckDB common table expressions shared by the SQL queries of several jobs.

The SQL modules are reference implementations of the jobs, written for clarity rather than speed.
They query views named after the tables and feeds, and tests compare each job with its query.
"""

CALL_DAY = "make_timestamp(epoch_us(called_at))::DATE"

_HAS_EARLIER_VIOLATION = (
    "pos > min(pos) FILTER (fault IS NOT NULL) OVER (PARTITION BY seq)"
)


def rounded_mean(score: str) -> str:
    """Build a SQL aggregate for the mean, rounded to one decimal with ties away from zero."""
    abs_tenths = (
        f"(20 * abs(sum({score})) + count({score})) // (2 * nullif(count({score}), 0))"
    )
    return f"(sign(sum({score})) * ({abs_tenths}) / 10)"


def bad_date(expr: str) -> str:
    """Build a SQL predicate that matches non-null strings that are not valid yyyy-MM-dd dates."""
    return f"""({expr} IS NOT NULL AND NOT (
        regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} NOT LIKE '0000%' AND try_cast({expr} AS DATE) IS NOT NULL))"""


def parse_date(expr: str) -> str:
    """Build a SQL expression that parses a date string, returning null if it is invalid."""
    return f"CASE WHEN NOT {bad_date(expr)} THEN try_cast({expr} AS DATE) END"


def movies_with_totals(cte_name: str, movies: str, watches: str, ratings: str) -> str:
    """Build a CTE of movies with `attendee` and `rate` aggregated from the given fact tables."""
    return f"""{cte_name} AS (
        SELECT m.*,
               (SELECT count(*) FROM {watches} w WHERE w.movie_id = m.id) AS attendee,
               coalesce((SELECT {rounded_mean("r.rate")} FROM {ratings} r
                         WHERE r.movie_id = m.id), 0) AS rate
        FROM {movies} m)"""


def build_watch_validation_ctes(users: str = "users", movies: str = "movie") -> str:
    """Build `watch_rows` (exploded calls with any violated rule) and the valid `new_watches`."""
    return f"""
    watch_positions AS (
        SELECT seq, pos::INT AS pos, user_id, movie_ids[pos] AS movie_id,
               seen_mins[pos] AS seen_min, {parse_date("watch_dates[pos]")} AS watch_date,
               {CALL_DAY} AS log_date,
               list_contains([{bad_date("d")} FOR d IN watch_dates], true) AS void
        FROM watch_calls, unnest(generate_series(1, len(movie_ids))) p(pos)),
    watch_faults AS (
        SELECT *, CASE WHEN user_id IS NULL OR movie_id IS NULL OR seen_min IS NULL THEN 'not_null'
                       WHEN seen_min < 1 THEN 'domain'
                       WHEN user_id NOT IN (SELECT id FROM {users})
                         OR movie_id NOT IN (SELECT id FROM {movies}) THEN 'reference' END AS fault
        FROM watch_positions),
    watch_rows AS (
        SELECT *, CASE WHEN void THEN 'bad_date' WHEN {_HAS_EARLIER_VIOLATION} THEN 'skipped'
                       ELSE fault END AS rule
        FROM watch_faults),
    new_watches AS (FROM watch_rows WHERE rule IS NULL)"""


def build_rating_validation_ctes(users: str = "users", movies: str = "movie") -> str:
    """Build `rating_rows` (exploded calls with any violated rule) and the valid `new_ratings`."""
    return f"""
    rating_positions AS (
        SELECT seq, pos::INT AS pos, user_id, movie_ids[pos] AS movie_id, rates[pos] AS rate,
               {CALL_DAY} AS log_date
        FROM rating_calls, unnest(generate_series(1, len(movie_ids))) p(pos)),
    rating_faults AS (
        SELECT *, CASE WHEN user_id IS NULL OR movie_id IS NULL OR rate IS NULL THEN 'not_null'
                       WHEN rate < 0 OR rate > 10 THEN 'domain'
                       WHEN user_id NOT IN (SELECT id FROM {users})
                         OR movie_id NOT IN (SELECT id FROM {movies}) THEN 'reference' END AS fault
        FROM rating_positions),
    rating_rows AS (
        SELECT *, CASE WHEN {_HAS_EARLIER_VIOLATION} THEN 'skipped' ELSE fault END AS rule
        FROM rating_faults),
    new_ratings AS (FROM rating_rows WHERE rule IS NULL)"""


FILMS = movies_with_totals("films", "movie", "user_movie", "movie_rate")

ALL_WATCHES = (
    "(SELECT movie_id FROM user_movie UNION ALL SELECT movie_id FROM new_watches)"
)

ALL_RATINGS = "(SELECT movie_id, rate FROM movie_rate UNION ALL SELECT movie_id, rate FROM new_ratings)"

# CTEs: `films` (before loading the watch and rating calls), `later_films` (after) and `new_log`.
LOADED_ACTIVITY = f"""{FILMS}, {build_watch_validation_ctes()}, {build_rating_validation_ctes()},
    {movies_with_totals("later_films", "movie", ALL_WATCHES, ALL_RATINGS)},
    new_log AS (
        SELECT user_id, movie_id, 'watch' AS actions, log_date, watch_date FROM new_watches
        UNION ALL SELECT user_id, movie_id, 'rate', log_date, NULL FROM new_ratings)"""

# Watches inner-joined to the movie table.
MOVIE_WATCHES = "movie_watches AS (FROM user_movie w JOIN movie m ON m.id = w.movie_id)"
