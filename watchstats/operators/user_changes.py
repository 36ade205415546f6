"""Apply user sign-ups, patches and renames as if they ran sequentially in `seq` order.

Each call is atomic. Failed calls are written to `rejected_user_calls` with the first rule they
violate: `unknown_user`, `length`, `not_null`, `domain` or `unique`.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.database import Database
from watchstats.operators.email_claims import find_rejected_claims
from watchstats.operators.integrity import (
    apply_defaults,
    assign_ids,
    violation_condition,
    reserve_ids,
)
from watchstats.operators.loads import (
    LoadResult,
    ResolveCallback,
    load_dataset,
    reject_faulty,
)
from watchstats.plans.components import TASK_ROWS
from watchstats.plans.concurrency import map_together
from watchstats.plans.joins import lookup_join
from watchstats.plans.ordering import running_totals
from watchstats.plans.staging import stage
from watchstats.schema import FEEDS, get_column_names

REJECTED_USER_CALLS = "rejected_user_calls"

# Table where `merge_edits` tracks, per user, the `seq` that last set each column.
EDIT_VERSIONS = "edit_versions"

# Table that maps each streamed sign-up call to the user it created.
SIGNUPS = "signups"

# Feeds that insert the parent rows referenced by other calls.
PARENT_FEEDS = ("user_calls", "catalog_calls")

_PROFILE_COLUMNS = ("first_name", "last_name", "age")
_EDITABLE_COLUMNS = (*_PROFILE_COLUMNS, "email")


def patch_users(
    db: Database, calls: DataFrame, task_rows: int = TASK_ROWS
) -> LoadResult:
    """Apply `patch_user` calls. Nulls keep existing values, and released emails can be reused."""
    patches = _validate_user_calls(calls, "patch_user")
    return _merge_user_calls(db, _resolve_email_conflicts(db, patches, task_rows))


def rename_users(db: Database, calls: DataFrame) -> LoadResult:
    """Apply `rename_user` calls. Unlike in a patch, a null first name is rejected."""
    return _merge_user_calls(db, _validate_user_calls(calls, "rename_user"))


def replay_user_calls(
    db: Database, calls: DataFrame, task_rows: int = TASK_ROWS
) -> LoadResult:
    """Apply sign-ups, patches and renames. Edits that precede a user's sign-up are rejected."""
    signups, last_id = assign_ids(
        db, "users", _validate_user_calls(calls, "add_user").drop("user_id")
    )
    edits = _validate_user_calls(calls, "patch_user", "rename_user")
    changes = edits.unionByName(signups.withColumnRenamed("id", "user_id"))
    resolved_calls = stage(_resolve_email_conflicts(db, changes, task_rows))
    return _merge_user_calls(reserve_ids(db, "users", last_id), resolved_calls)


def apply_all_calls(
    db: Database,
    feeds: Mapping[str, DataFrame],
    as_of: date | None = None,
    settle: ResolveCallback = reject_faulty,
) -> Database:
    """Like `load_dataset`, but also apply patches and renames.

    The user and catalog feeds are independent, so they are applied concurrently. Watches and
    ratings depend on both and are loaded afterwards.
    """

    def apply_feed(name: str) -> Database:
        if name == "user_calls":
            return replay_user_calls(db, feeds[name]).db
        return load_dataset(db, {name: feeds[name]}, as_of, settle)

    parent_feeds = [name for name in PARENT_FEEDS if name in feeds]
    activity_feeds = {
        name: calls for name, calls in feeds.items() if name not in parent_feeds
    }
    db = db.combine(map_together(db.spark, apply_feed, parent_feeds))
    return load_dataset(db, activity_feeds, as_of, settle)


def ensure_edit_versions(db: Database) -> Database:
    """Add an empty edit versions table to `db` if it does not exist."""
    columns = ["id", *(f"{name}_seq" for name in _PROFILE_COLUMNS), "last_seq"]
    return db.declare(EDIT_VERSIONS, ", ".join(f"{name} bigint" for name in columns))


def merge_edits(db: Database, calls: DataFrame) -> LoadResult:
    """Apply renames and patches without an email from batches that may arrive out of order.

    Each column keeps the value with the highest `seq`, so a late edit never overwrites a newer one.
    Email changes are order-dependent and are handled by `replay_user_calls` instead.
    """
    edits = _validate_user_calls(calls, "patch_user", "rename_user").filter(
        "email IS NULL"
    )
    validated = stage(
        _require_user(edits, db.keyed("users", "user_id", "bigint(NULL) AS since"))
    )
    seq_columns = {name: f"{name}_seq" for name in _PROFILE_COLUMNS}
    latest_edits = (
        validated.filter("rule IS NULL")
        .groupBy(F.expr("user_id AS id"))
        .agg(
            *map(_latest_non_null, _PROFILE_COLUMNS),
            *(
                F.expr(f"max(nvl2({name}, seq, NULL)) AS {seq}")
                for name, seq in seq_columns.items()
            ),
            F.expr("max(seq) AS last_seq"),
        )
    )
    version_columns = [*seq_columns.values(), "last_seq"]
    db = ensure_edit_versions(db)
    stored_versions = db[EDIT_VERSIONS].withColumnsRenamed(
        {seq: f"old_{seq}" for seq in version_columns}
    )
    updates = {
        name: F.expr(f"if({seq} >= coalesce(old_{seq}, {seq}), new_{name}, {name})")
        for name, seq in seq_columns.items()
    }
    merged = stage(
        latest_edits.join(db["users"], "id")
        .join(stored_versions, "id", "left")
        .withColumns(
            {
                **updates,
                **{seq: F.greatest(seq, f"old_{seq}") for seq in version_columns},
            }
        )
        .select(*get_column_names("users"), *version_columns)
    )
    db = db.upsert("users", merged.select(get_column_names("users")), ["id"])
    db = db.upsert(EDIT_VERSIONS, merged.select("id", *version_columns), ["id"])
    return LoadResult(
        db.append(REJECTED_USER_CALLS, validated.filter("rule IS NOT NULL")), validated
    )


def users_with_call_counts(result: LoadResult) -> DataFrame:
    """Return all users after a load, with their `accepted` and `rejected` call counts."""
    counts = result.judged.groupBy(F.expr("user_id AS id")).agg(
        F.expr("count_if(rule IS NULL) AS accepted"), F.expr("count(rule) AS rejected")
    )
    return (
        result.db["users"]
        .join(counts, "id", "left")
        .fillna(0, ["accepted", "rejected"])
    )


def account_changes(before: Database, after: Database, log_date: date) -> DataFrame:
    """Return each user in `after` with a `status` and their log count on `log_date` as `logged`.

    The status is `added` for new users, `updated` if a name, age or email differs from `before`,
    and `unchanged` otherwise, including when edits cancel out.
    """
    account_sql = f"struct({', '.join(_EDITABLE_COLUMNS)})"
    daily_log = after["user_log"].filter(F.col("log_date") == log_date)
    return (
        after["users"]
        .join(before.keyed("users", "id", f"{account_sql} AS old"), "id", "left")
        .join(daily_log.groupBy(F.expr("user_id AS id")).count(), "id", "left")
        .selectExpr(
            "id",
            *_EDITABLE_COLUMNS,
            f"nvl2(old, if(old <=> {account_sql}, 'unchanged', 'updated'), 'added') AS status",
            "coalesce(count, 0) AS logged",
        )
    )


def account_history(db: Database, calls: DataFrame) -> DataFrame:
    """Replay the calls and return the version history (SCD Type 2) of each account.

    A user's `version` 1 is the stored row or sign-up, and each accepted call adds a version. It is
    valid from `from_seq` (inclusive, null if stored) to `to_seq` (exclusive, null if current).
    """
    changes = replay_user_calls(db, calls).accepted.selectExpr(
        "user_id AS id", "seq", *_EDITABLE_COLUMNS
    )
    events = changes.unionByName(
        db["users"].selectExpr("id", "bigint(NULL) AS seq", *_EDITABLE_COLUMNS)
    )
    forward_fill_exprs = {
        f"last_set_{c}": f"nvl2({c}, struct(seq, {c}), NULL)" for c in _EDITABLE_COLUMNS
    }
    versions = stage(
        running_totals(
            events, "id", ["seq"], sums={"version": "1"}, maxima=forward_fill_exprs
        ).selectExpr(
            "id",
            "version",
            "seq AS from_seq",
            *(f"last_set_{c}.{c}" for c in _EDITABLE_COLUMNS),
        )
    )
    end_seqs = versions.filter("version > 1").selectExpr(
        "id", "version - 1", "from_seq"
    )
    return versions.join(
        end_seqs.toDF("id", "version", "to_seq"), ["id", "version"], "left"
    ).select("id", "version", "from_seq", "to_seq", *_EDITABLE_COLUMNS)


def _validate_user_calls(calls: DataFrame, *kinds: str) -> DataFrame:
    """Select calls of the given kinds, null out unused arguments and run row-level checks.

    `rule` holds the first violation, if any. Calls of one kind may omit `kind` and any argument.
    """
    if "kind" not in calls.columns:
        (kind,) = kinds
        calls = calls.withColumn("kind", F.lit(kind))
    unused_by_renames = ("last_name", "age", "email", "gender")

    def build_argument_sql(name: str, data_type: str) -> str:
        if name not in calls.columns:
            return f"CAST(NULL AS {data_type}) AS {name}"
        if name in unused_by_renames:
            return f"if(kind = 'rename_user', NULL, {name}) AS {name}"
        return name

    rule_sql = f"""
        CASE WHEN {violation_condition("length", "users", _EDITABLE_COLUMNS)} THEN 'length'
             WHEN kind = 'add_user' AND ({violation_condition("not_null", "users", _EDITABLE_COLUMNS)}) THEN 'not_null'
             WHEN kind = 'rename_user' AND first_name IS NULL THEN 'not_null'
             WHEN {violation_condition("domain", "users", _EDITABLE_COLUMNS)} THEN 'domain'
        END AS rule"""
    return (
        calls.filter(F.col("kind").isin(*kinds))
        .selectExpr(
            *(
                build_argument_sql(field.name, field.type)
                for field in FEEDS["user_calls"]
            )
        )
        .selectExpr("*", rule_sql)
    )


def _resolve_email_conflicts(
    db: Database, calls: DataFrame, task_rows: int
) -> DataFrame:
    claims = calls.filter("rule IS NULL AND email IS NOT NULL AND user_id IS NOT NULL")
    claims = claims.withColumn("signup", F.expr("kind = 'add_user'"))
    rejected_claims = find_rejected_claims(db["users"], claims, task_rows).selectExpr(
        "seq", "'unique' AS _lost"
    )
    validated = calls.join(rejected_claims, "seq", "left")
    return validated.withColumn("rule", F.coalesce("rule", "_lost")).drop("_lost")


def _require_user(calls: DataFrame, accounts: DataFrame) -> DataFrame:
    """Reject edits whose user is missing from `accounts` or created by a later call (`since`)."""
    user_exists = "kind = 'add_user' OR (_known AND coalesce(since < seq, true))"
    joined = lookup_join(
        calls, accounts.selectExpr("*", "true AS _known"), "user_id", "left"
    )
    validated = joined.withColumn(
        "rule", F.expr(f"if({user_exists}, rule, 'unknown_user')")
    )
    return validated.select(calls.columns)


def _latest_non_null(name: str) -> Column:
    return F.expr(f"max_by({name}, nvl2({name}, seq, NULL)) AS new_{name}")


def _merge_user_calls(db: Database, calls: DataFrame) -> LoadResult:
    """Check that users exist and upsert the accepted calls. All other checks must have run."""
    is_valid_signup = "kind = 'add_user' AND rule IS NULL"
    accounts = db.keyed("users", "user_id", "bigint(NULL) AS since").unionByName(
        calls.filter(is_valid_signup).selectExpr("user_id", "seq AS since")
    )
    validated = stage(_require_user(calls, accounts))
    accepted = validated.filter("rule IS NULL").withColumnRenamed("user_id", "id")
    new_users = apply_defaults(accepted.filter(is_valid_signup), "users").select(
        get_column_names("users")
    )
    changed_users = (
        db["users"]
        .unionByName(new_users)
        .join(
            accepted.groupBy("id").agg(*map(_latest_non_null, _EDITABLE_COLUMNS)), "id"
        )
        .withColumns(
            {name: F.coalesce(f"new_{name}", name) for name in _EDITABLE_COLUMNS}
        )
        .select(get_column_names("users"))
    )
    db = db.upsert("users", changed_users, ["id"]).append(
        REJECTED_USER_CALLS, validated.filter("rule IS NOT NULL")
    )
    return LoadResult(db, validated)
