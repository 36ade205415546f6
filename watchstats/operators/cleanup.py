"""Remove rows from a database, cascading to all dependent data."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.operators.integrity import violation_condition, persist_last_ids
from watchstats.operators.loads import LOAD_STAGES, backfill_export
from watchstats.operators.totals import retract_totals
from watchstats.operators.user_changes import EDIT_VERSIONS, SIGNUPS
from watchstats.operators.waiting_calls import HELD_ACCOUNTS
from watchstats.plans.concurrency import map_together
from watchstats.plans.joins import lookup_join
from watchstats.plans.staging import stage
from watchstats.schema import KEYED_TABLES, get_exported_fields
from watchstats.sources.call_files import QUARANTINE

QUARANTINE_PREFIX = "quarantined_"

# Tables whose `id` column is a user id. Other tables reference users by `user_id`.
_USER_TABLES = ("users", EDIT_VERSIONS, SIGNUPS, HELD_ACCOUNTS)

# Matches a user id or email in a JSON line, even if the rest of the line is malformed.
_USER_REFERENCE_PATTERN = r"""(?:user_id|email)["']?\s*:\s*["']?([^"',}\s]+)"""


def repair_database(db: Database, as_of: date | None = None) -> Database:
    """Return the nine tables with only their valid rows, and rebuild the totals and log to match.

    Invalid rows go to `quarantined_<table>` with the first applicable `outcome`: `length`,
    `domain`, `unique` (a valid user with a lower id has the email), `reference` (a parent row is
    missing) or `cascade` (a parent row is quarantined). Their ids are never reused.
    """
    validated: dict[str, DataFrame] = {}
    for load_stage in LOAD_STAGES:
        validated |= zip(
            load_stage,
            map_together(
                db.spark, partial(_validate_stored_rows, db, validated), load_stage
            ),
        )
    repaired = Database(db.spark, marks=persist_last_ids(db, *KEYED_TABLES).marks)
    for table, rows in validated.items():
        valid = rows.filter("outcome IS NULL")
        invalid = rows.filter("outcome IS NOT NULL")
        repaired = repaired.put(
            **{table: valid.drop("outcome"), QUARANTINE_PREFIX + table: invalid}
        )
    return backfill_export(repaired, as_of)


def find_dormant_users(db: Database, cutoff: date) -> DataFrame:
    """Return the `user_id` of explicitly unsubscribed users whose watches all predate `cutoff`."""
    recent_watches = db["user_movie"].filter(
        f"watch_date IS NULL OR watch_date >= DATE '{cutoff}'"
    )
    unsubscribed = db["users"].filter("NOT is_subscribed").selectExpr("id AS user_id")
    return unsubscribed.join(
        recent_watches.select("user_id").distinct(), "user_id", "left_anti"
    )


def erase_users(db: Database, user_ids: DataFrame) -> Database:
    """Delete the rows for each `user_id` in `user_ids` from every table that references users.

    `db` must have stored totals. Only totals for movies that lose a watch or a rating change.
    Quarantined lines that mention an erased user's id or current email are also deleted.
    """
    user_ids = stage(user_ids.select("user_id"))
    deleted_rows = (
        lookup_join(db[table], user_ids, "user_id", "semi")
        for table in ("user_movie", "movie_rate")
    )
    db = retract_totals(persist_last_ids(db, "users"), *deleted_rows)
    if QUARANTINE in db:
        accounts = db.keyed("users", "user_id", "trim(email)").join(
            user_ids, "user_id", "right"
        )
        identifiers = accounts.toDF("id", "email").selectExpr(
            "explode(array(string(id), email)) AS name"
        )
        user_reference = F.explode(
            F.regexp_extract_all("line", F.lit(_USER_REFERENCE_PATTERN), 1)
        ).alias("name")
        matched = lookup_join(
            db[QUARANTINE].select("line", user_reference),
            identifiers.distinct(),
            "name",
            "semi",
        )
        remaining = lookup_join(
            db[QUARANTINE], matched.select("line").distinct(), "line", "left_anti"
        )
        db = db.put(**{QUARANTINE: remaining})
    for table in db.tables:
        join_key = "id" if table in _USER_TABLES else "user_id"
        if join_key in db[table].columns:
            db = db.put(
                **{
                    table: lookup_join(
                        db[table], user_ids.toDF(join_key), join_key, "left_anti"
                    )
                }
            )
    return db


def _validate_stored_rows(
    db: Database, parents: dict[str, DataFrame], table: str
) -> DataFrame:
    fields = get_exported_fields(table)
    columns = [field.name for field in fields]
    rows = db[table].select(columns)
    violations = {
        rule: violation_condition(rule, table, columns) for rule in ("length", "domain")
    }
    if table == "users":
        valid = rows.filter(f"({' OR '.join(violations.values())}) IS NOT TRUE")
        email_owners = valid.groupBy("email").agg(F.expr("min(id) AS holder"))
        rows, violations["unique"] = (
            lookup_join(rows, email_owners, "email", "left"),
            "holder < id",
        )
    if foreign_keys := {field.name: field.parent for field in fields if field.parent}:
        for key, parent in foreign_keys.items():
            parent_status = parents[parent].selectExpr(
                f"id AS {key}", f"outcome IS NULL AS {key}_kept"
            )
            rows = lookup_join(rows, parent_status, key, "left")
        violations["reference"] = " OR ".join(
            f"{key} IS NOT NULL AND {key}_kept IS NULL" for key in foreign_keys
        )
        violations["cascade"] = " OR ".join(f"NOT {key}_kept" for key in foreign_keys)
    cases = " ".join(
        f"WHEN {condition} THEN '{outcome}'"
        for outcome, condition in violations.items()
    )
    return stage(rows.selectExpr(*columns, f"CASE {cases} END AS outcome"))
