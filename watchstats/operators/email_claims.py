"""Resolve email uniqueness conflicts with the same result as running the calls sequentially.

A *claim* is an otherwise valid call that sets an email. It is rejected if another user owns that
email at that point; if it succeeds, the user's previous email is released. One outcome can
therefore depend on a long chain of earlier ones. Claims are resolved in three steps:

1. Aggregations resolve the independent claims: the first on an unused email, and those on an email
   whose owner has not tried to change it. This handles a hot address with millions of claims.
2. The remaining events are partitioned by connected component, keyed by `lane`. A user's history
   is split at each claim guaranteed to succeed, so a very active user does not merge components.
3. Each partition is replayed in `seq` order. One too large for a task is sliced once. Each slice
   passes its owners forward to the next slice that needs them, so the work stays linear.

Owners and claims share one schema: `seq`, `user_id`, `email`, `signup`. Owners have a null `seq`.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.plans.components import TASK_ROWS, partition_by_component
from watchstats.plans.joins import lookup_join, union_all
from watchstats.plans.ordering import running_totals
from watchstats.plans.staging import StagedSteps, stage, stage_counted
from watchstats.schema import SHORT_TEXT_LENGTH

_EVENT_COLUMNS = ("seq", "user_id", "email", "signup")
_MAX_SEQ_SQL = f"{2**63 - 1}L"


def find_rejected_claims(
    users: DataFrame, claims: DataFrame, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Return the `seq` of every claim whose email is owned by another user at that point.

    A `signup` claim creates its user. Any other claim by a user who does not exist at that point
    has no effect, and may or may not be returned.
    """
    owners = users.selectExpr(
        "bigint(NULL) AS seq", "id AS user_id", "email", "false AS signup"
    )
    events = stage(
        _resolve_independent_claims(
            stage(_with_email_owners(claims.select(*_EVENT_COLUMNS), owners))
        )
    )
    contested_events, event_count = stage_counted(_select_contested_events(events))
    if not event_count:
        return _select_rejected_seqs(events)
    if event_count > task_rows:
        contested_events, event_count = stage_counted(
            _split_account_histories(contested_events)
        )
    edges = contested_events.filter("contested")
    partitioned, all_fit = partition_by_component(
        contested_events, event_count, edges, "user_id", "email", task_rows
    )
    rejected = (
        _select_rejected_seqs(stage(_replay(partitioned)))
        if all_fit
        else _replay_in_slices(partitioned, task_rows)
    )
    return union_all([_select_rejected_seqs(events), rejected])


def _select_rejected_seqs(events: DataFrame) -> DataFrame:
    return events.filter("verdict = 'refused'").select("seq")


def _with_email_owners(claims: DataFrame, owners: DataFrame) -> DataFrame:
    """Union the claims with the claimants' owner rows and one inactive owner per claimed email."""
    claimants = claims.selectExpr("user_id", "true AS active").distinct()
    flagged = owners.join(claimants, "user_id", "left")
    inactive_owners = lookup_join(
        flagged.filter("active IS NULL"),
        claims.select("email").distinct(),
        "email",
        "left_semi",
    )
    relevant_owners = flagged.filter("active").unionByName(
        inactive_owners.dropDuplicates(["email"])
    )
    return claims.unionByName(relevant_owners.drop("active"))


def _resolve_independent_claims(events: DataFrame) -> DataFrame:
    """Assign each claim a `verdict`: `free`, `refused`, or `open` if it depends on other claims."""
    user_stats = events.groupBy("user_id").agg(
        F.expr("bool_or(seq IS NULL) AS present"),
        F.expr("min(if(signup, seq, NULL)) AS signup_seq"),
        F.expr("min(seq) AS first_move"),
        F.expr("max(seq) AS last_move"),
    )
    events = lookup_join(events, user_stats, "user_id").filter(
        "present OR seq >= signup_seq"
    )
    email_stats = events.groupBy("email").agg(
        F.expr("min(user_id) = max(user_id) AS one_user"),
        F.expr(
            f"max(if(seq IS NULL, coalesce(first_move, {_MAX_SEQ_SQL}), NULL)) AS held_until"
        ),
        F.expr("min(seq) AS first_claim"),
        F.expr(
            "min_by((present OR signup) AND seq = last_move, seq) AS first_claim_stays"
        ),
    )
    verdict_expr = """
        CASE WHEN seq IS NULL THEN 'held'
             WHEN one_user THEN 'free'
             WHEN held_until IS NOT NULL THEN if(seq < held_until, 'refused', 'open')
             WHEN seq = first_claim THEN 'free'
             ELSE if(first_claim_stays, 'refused', 'open')
        END AS verdict"""
    return lookup_join(events, email_stats, "email").selectExpr(
        *_EVENT_COLUMNS, verdict_expr
    )


def _select_contested_events(events: DataFrame) -> DataFrame:
    """Select events on `contested` emails, plus those that create their users or release them.

    Only the first of a user's consecutive uncontested claims releases a contested email. The rest
    are pruned within blocks of 65,536 `seq` values, bounding the window even for a very active user.
    """
    contested_emails = events.filter("verdict = 'open'").selectExpr(
        "email", "true AS contested"
    )
    candidates = lookup_join(
        events.filter("verdict != 'refused'"),
        contested_emails.distinct(),
        "email",
        "left",
    )
    affected_users = candidates.filter("contested").select("user_id").distinct()
    window_spec = "PARTITION BY user_id, shiftright(seq, 16) ORDER BY seq"
    return (
        lookup_join(candidates, affected_users, "user_id", "left_semi")
        .selectExpr(*_EVENT_COLUMNS, "verdict", "contested IS NOT NULL AS contested")
        .withColumn(
            "needed",
            F.expr(f"contested OR lag(contested, 1, true) OVER ({window_spec})"),
        )
        .filter("needed")
        .drop("needed")
    )


def _split_account_histories(contested_events: DataFrame) -> DataFrame:
    """Split user histories at guaranteed claims, giving each segment its own `user_id`.

    Verdicts are unchanged: after a `free` claim, a user known to exist owns that email regardless
    of earlier events. The claim becomes two events: the old account switches to an uncontested
    email, and a new account signs up with the claimed one. Each uncontested email is replaced by a
    placeholder too long for any call to claim, so one user's accounts cannot conflict over it.
    """
    known_users = contested_events.filter(
        "seq IS NULL OR (signup AND verdict = 'free')"
    )
    flagged = lookup_join(
        contested_events,
        known_users.selectExpr("user_id", "true AS known"),
        "user_id",
        "left",
    )
    is_guaranteed = F.expr("known IS NOT NULL AND verdict = 'free' AND NOT signup")
    release_events = flagged.filter(is_guaranteed).withColumn("contested", F.lit(False))
    events = flagged.withColumn("signup", F.col("signup") | is_guaranteed).unionByName(
        release_events
    )
    events = stage(events.withColumn("event_id", F.monotonically_increasing_id()))
    segment_start = {
        "opening": "if(seq IS NULL OR signup, struct(seq, event_id), NULL)"
    }
    return (
        running_totals(
            events, "user_id", ["seq", "signup"], sums={}, maxima=segment_start
        )
        .filter("opening IS NOT NULL")
        .withColumn("user_id", F.col("opening.event_id"))
        .withColumn(
            "email",
            F.expr(f"if(contested, email, space({SHORT_TEXT_LENGTH}) || event_id)"),
        )
        .select(*_EVENT_COLUMNS, "contested")
    )


def _replay_in_slices(partitioned: DataFrame, task_rows: int) -> DataFrame:
    """Replay all partitions in sequential slices, each sized to fit one task with its owner rows.

    `due` lists the steps in which an event's user or email has a claim. Owner rows are staged for
    the next such step, and rejections for the step after the last.
    """
    numbered = running_totals(
        partitioned.filter("seq IS NOT NULL"), "lane", ["seq"], {"number": "1"}
    )
    step_expr = f"int((number - 1) div {max(task_rows // 3, 1)}) AS step"
    claims, last_step = stage_counted(
        numbered.selectExpr("lane", *_EVENT_COLUMNS, step_expr), "max(step)"
    )
    events = union_all(
        [claims, partitioned.filter("seq IS NULL").select("lane", *_EVENT_COLUMNS)],
        fill=True,
    )
    for key in ("user_id", "email"):
        steps_by_key = claims.groupBy(key).agg(
            F.collect_set("step").alias(f"{key}_steps")
        )
        events = lookup_join(events, steps_by_key, key, "left")
    due_expr = "array_union(coalesce(user_id_steps, array()), coalesce(email_steps, array())) AS due"
    events = events.selectExpr(
        "lane", *_EVENT_COLUMNS, due_expr, "coalesce(step, array_min(due)) AS step"
    )
    steps = StagedSteps(events.dropna(subset="step"))

    for step in range(last_step + 1):
        claims = steps[step].filter("seq IS NOT NULL")
        owners = steps[step].filter("seq IS NULL")
        replayed = stage(_replay(_with_email_owners(claims, owners)))
        accepted = claims.join(replayed.filter("verdict = 'won'"), "seq", "left_semi")
        events_by_user = owners.unionByName(accepted).groupBy("lane", "user_id")
        next_owners = events_by_user.agg(
            F.expr("max(struct(seq, email, due)) AS last")
        ).selectExpr(
            *("lane", "user_id", "last.email", "false AS signup", "last.due"),
            f"array_min(filter(last.due, due -> due > {step})) AS step",
        )
        rejected = _select_rejected_seqs(replayed).withColumn(
            "step", F.lit(last_step + 1)
        )
        steps.add(union_all([next_owners.dropna(subset="step"), rejected], fill=True))
    return steps[last_step + 1].select("seq")


def _replay(events: DataFrame) -> DataFrame:
    schema = "seq bigint, user_id bigint, email string, verdict string"
    return (
        events.select("lane", *_EVENT_COLUMNS)
        .groupBy("lane")
        .applyInArrow(_replay_partition, schema)
    )


def _replay_partition(events: pa.Table) -> pa.Table:
    events = events.sort_by("seq", null_placement="at_start")
    email_by_user = {}
    owner_counts = Counter()
    verdicts = []
    for seq, user_id, email, signup in zip(
        *(events[name].to_pylist() for name in _EVENT_COLUMNS)
    ):
        current_email = email_by_user.get(user_id)
        if seq is not None and current_email is None and not signup:
            verdicts.append("void")
        elif seq is not None and owner_counts[email] > (current_email == email):
            verdicts.append("refused")
        else:
            verdicts.append("held" if seq is None else "won")
            owner_counts[current_email] -= 1
            owner_counts[email] += 1
            email_by_user[user_id] = email
    return events.select(_EVENT_COLUMNS[:3]).append_column(
        "verdict", pa.array(verdicts, pa.string())
    )
