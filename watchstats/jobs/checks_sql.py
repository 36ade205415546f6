"""DuckDB reference queries for the data quality jobs."""

from watchstats.jobs.loads_sql import build_new_id_expr
from watchstats.schema import (
    EXPORTED_TABLES,
    FEEDS,
    get_column_names,
    get_exported_fields,
)

_LIST = "unnest(generate_series(1, len({}))) p(pos)"

# Incoming rows for each target table, extracted from the call feeds.
_INCOMING = {
    "users": "(SELECT *, 0 AS pos FROM user_calls WHERE kind = 'add_user')",
    "director": "(SELECT *, 0 AS pos FROM catalog_calls WHERE kind = 'add_director')",
    "actor": "(SELECT *, 0 AS pos FROM catalog_calls WHERE kind = 'add_actor')",
    "producer": "(SELECT *, 0 AS pos FROM catalog_calls WHERE kind = 'add_producer')",
    "movie": "(SELECT *, 0 AS pos FROM catalog_calls WHERE kind = 'add_movie')",
    "movie_actor": f"""(SELECT *, actor_ids[pos] AS actor_id
        FROM catalog_calls, {_LIST.format("actor_ids")} WHERE kind = 'add_cast')""",
    "user_movie": f"""(SELECT *, movie_ids[pos] AS movie_id, seen_mins[pos] AS seen_min
        FROM watch_calls, {_LIST.format("movie_ids")})""",
    "movie_rate": f"""(SELECT *, movie_ids[pos] AS movie_id, rates[pos] AS rate
        FROM rating_calls, {_LIST.format("movie_ids")})""",
}

# Constraints are defined independently of `watchstats.schema` to catch mistakes in either one.
_REQUIRED_COLUMNS = {
    "users": ["first_name", "last_name", "email"],
    "director": ["first_name", "last_name"],
    "actor": ["first_name", "last_name"],
    "producer": ["name"],
    "movie": ["name", "director_id", "producer_id", "duration"],
    "movie_actor": ["movie_id", "actor_id"],
    "user_movie": ["user_id", "movie_id", "seen_min"],
    "movie_rate": ["user_id", "movie_id", "rate"],
}
_MAX_LENGTHS = {
    "users": {"first_name": 100, "last_name": 100, "email": 100},
    "director": {"first_name": 100, "last_name": 100, "bio": 500},
    "actor": {"first_name": 100, "last_name": 100, "bio": 500},
    "producer": {"name": 100, "country": 100},
    "movie": {"name": 100, "genre": 100, "summary": 500},
}
_OUT_OF_RANGE = [
    ("users", "age", "age < 1"),
    ("director", "age", "age < 1"),
    ("actor", "age", "age < 1"),
    ("movie", "duration", "duration < 1"),
    ("user_movie", "seen_min", "seen_min < 1"),
    ("movie_rate", "rate", "rate < 0 OR rate > 10"),
]
_FOREIGN_KEYS = [
    ("movie", "director_id", "director"),
    ("movie", "producer_id", "producer"),
    ("movie_actor", "movie_id", "movie"),
    ("movie_actor", "actor_id", "actor"),
    ("user_movie", "user_id", "users"),
    ("user_movie", "movie_id", "movie"),
    ("movie_rate", "user_id", "users"),
    ("movie_rate", "movie_id", "movie"),
]

_union_all = "\nUNION ALL ".join

COLUMN_PROFILES = _union_all(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, '{field.type}' AS data_type,
        count(*) AS row_count, count(*) FILTER ({field.name} IS NULL) AS null_count,
        {f"max(length({field.name}))" if field.type == "string" else "NULL"}::INT AS max_length
    FROM {table}"""
    for table in EXPORTED_TABLES
    for field in get_exported_fields(table)
)

NEW_IDS = _union_all(
    f"SELECT '{table}' AS table_name, seq, {build_new_id_expr(table)} FROM {_INCOMING[table]}"
    for table in ("users", "director", "actor", "producer", "movie")
)

MISSING_VALUES = _union_all(
    f"""SELECT '{table}' AS table_name, seq, pos::INT AS pos, '{column}' AS column_name
    FROM {_INCOMING[table]} WHERE {column} IS NULL"""
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns
)

LENGTH_VIOLATIONS = _union_all(
    f"""SELECT '{table}' AS table_name, seq, '{column}' AS column_name,
        length({column})::INT AS text_length, {limit} AS max_length
    FROM {_INCOMING[table]} WHERE length({column}) > {limit}"""
    for table, limits in _MAX_LENGTHS.items()
    for column, limit in limits.items()
)

VALUES_OUT_OF_RANGE = _union_all(
    f"""SELECT '{table}' AS table_name, seq, pos::INT AS pos, '{column}' AS column_name,
        {column} AS bad_value
    FROM {_INCOMING[table]} WHERE {condition}"""
    for table, column, condition in _OUT_OF_RANGE
)

FOREIGN_KEY_VIOLATIONS = _union_all(
    f"""SELECT '{table}' AS table_name, seq, pos::INT AS pos, '{column}' AS column_name,
        {column} AS missing_id
    FROM {_INCOMING[table]}
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent})"""
    for table, column, parent in _FOREIGN_KEYS
)

DUPLICATE_EMAILS = f"""
SELECT seq, email, stored_id,
       CASE WHEN stored_id IS NULL THEN min(seq) OVER (PARTITION BY email) END AS winner_seq
FROM {_INCOMING["users"]}
LEFT JOIN (SELECT email, min(id) AS stored_id FROM users GROUP BY email) USING (email)
WHERE length(first_name) <= 100 AND length(last_name) <= 100 AND length(email) <= 100
  AND coalesce(age, 1) > 0
QUALIFY winner_seq IS DISTINCT FROM seq"""

_AUDITS = [
    *(
        (
            table,
            column,
            "reference",
            f"count(*) FILTER ({column} NOT IN (SELECT id FROM {parent}))",
        )
        for table, column, parent in _FOREIGN_KEYS
    ),
    *(
        (table, column, "domain", f"count(*) FILTER ({condition})")
        for table, column, condition in _OUT_OF_RANGE
    ),
    ("users", "email", "unique", "count(email) - count(DISTINCT email)"),
]

AUDIT_RESULTS = _union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
        count({column}) AS checked, {violation_count_expr} AS violations
    FROM {table}""" for table, column, rule, violation_count_expr in _AUDITS
)


def _repeats(feed: str) -> str:
    argument_columns = ", ".join(get_column_names(feed)[2:])
    return f"""(
        SELECT '{feed}' AS feed, seq, first(seq) OVER same AS first_seq,
               (epoch_us(called_at) - epoch_us(first(called_at) OVER same)) / 1e6 AS seconds_later
        FROM {feed} WINDOW same AS (PARTITION BY {argument_columns} ORDER BY seq)
        QUALIFY seq > first_seq)"""


DUPLICATE_CALLS = " UNION ALL ".join(map(_repeats, FEEDS))

SPELLING_VARIANTS = r"""
WITH texts(table_name, column_name, spelling, plain) AS (
    SELECT 'movie', 'genre', genre, regexp_replace(genre, '[\pZ\p{Cc}\pP]', '', 'g') FROM movie
    UNION ALL
    SELECT 'producer', 'country', country, regexp_replace(country, '[\pZ\p{Cc}\pP]', '', 'g')
    FROM producer
    UNION ALL
    SELECT 'users', 'email', email, regexp_replace(email, '[\pZ\p{Cc}]', '', 'g') FROM users),
spellings AS (SELECT *, count(*) AS n FROM texts WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT table_name, column_name, spelling, n AS rows,
       first(spelling) OVER alike AS usual, first(n) OVER alike AS usual_rows
FROM spellings
WINDOW alike AS (PARTITION BY table_name, lower(nfc_normalize(plain)) ORDER BY n DESC, spelling)
QUALIFY spelling != usual"""
