"""Data quality reports on duplicate calls and spelling variants.

Loads never deduplicate or normalize: a call sent twice counts twice, and `usa` differs from `USA`.
These read-only reports show how often that happens.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.plans.joins import lookup_join, union_all
from watchstats.plans.staging import stage

# Free-text columns that reports and rules match exactly, mapped to the characters to strip when
# detecting variants. Case and the Unicode normalization form of accents are also ignored.
IGNORED_CHARACTERS = {
    ("movie", "genre"): r"[\p{Z}\p{Cc}\p{P}]",
    ("producer", "country"): r"[\p{Z}\p{Cc}\p{P}]",
    ("users", "email"): r"[\p{Z}\p{Cc}]",
}


def find_duplicate_calls(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find calls with the same arguments as an earlier call in the same feed, such as retries.

    Each row includes `first_seq`, the original call, and `seconds_later`, the delay since that call.
    Only a SHA-256 digest of the arguments is shuffled, regardless of string and list sizes.
    """

    def hash_arguments(feed: str) -> DataFrame:
        arguments = ", ".join(feeds[feed].drop("seq", "called_at").columns)
        digest = f"sha2(to_json(struct({arguments})), 256) AS digest"
        return feeds[feed].selectExpr(digest, f"'{feed}' AS feed", "seq", "called_at")

    calls = stage(union_all(map(hash_arguments, feeds)))
    originals = (
        calls.groupBy("digest", "feed")
        .agg(
            F.expr("count(1) AS copies"),
            F.expr("min(seq) AS first_seq"),
            F.expr("min_by(called_at, seq) AS first_at"),
        )
        .filter("copies > 1")
    )
    delay = (
        "(unix_micros(called_at) - unix_micros(first_at)) / 1000000 AS seconds_later"
    )
    duplicates = lookup_join(calls, originals, ["digest", "feed"]).filter(
        "seq > first_seq"
    )
    return duplicates.selectExpr("feed", "seq", "first_seq", delay)


def find_spelling_variants(db: Database) -> DataFrame:
    """Find genres, countries and emails that are spelling variants of a more frequent value.

    Returns one row per variant with its count (`rows`), the most frequent spelling (`usual`) and
    that spelling's count (`usual_rows`). Ties go to the spelling that sorts first.
    """
    spellings = stage(
        union_all(
            db[table]
            .filter(f"{column} IS NOT NULL")
            .groupBy(F.col(column).alias("spelling"))
            .agg(F.expr("count(1) AS rows"))
            .selectExpr("*", f"'{table}' AS table_name", f"'{column}' AS column_name")
            .withColumn("plain", F.lower(F.regexp_replace("spelling", pattern, "")))
            for (table, column), pattern in IGNORED_CHARACTERS.items()
        )
    )
    spellings = spellings.withColumn("plain", F.collate("plain", "UNICODE"))
    group_keys = ["plain", "table_name", "column_name"]
    variant_groups = (
        spellings.groupBy(group_keys)
        .agg(
            F.expr("count(1) AS spellings"),
            F.expr("min(struct(-rows, spelling)).spelling AS usual"),
            F.expr("max(rows) AS usual_rows"),
        )
        .filter("spellings > 1")
    )
    variants = spellings.join(variant_groups, group_keys).filter("spelling != usual")
    return variants.select(
        "table_name", "column_name", "spelling", "rows", "usual", "usual_rows"
    )
