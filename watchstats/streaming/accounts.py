"""Cache a store's accounts in Spark's keyed state, so a micro-batch reads only those it references.

One streaming aggregation holds each account by id, and the number of accounts per email. The
table's change feed seeds and updates it. Calls are added as key-only lookup rows, and in update
mode it emits only the keys that a batch has touched. The batch operators then run on that subset
as if it were the full table. Partial aggregation runs before the shuffle, so even a hot user or
email in a third of the calls costs one row per task, and no row passes through Python.

The store remains the source of truth. Changes not yet in the state are read from the feed, so a
batch sees exactly the committed accounts, even after a crash or another job's load.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchstats.database import Database
from watchstats.operators.integrity import persist_last_ids
from watchstats.operators.waiting_calls import HELD_ACCOUNTS, waiting_user_ids
from watchstats.plans.joins import null_safe_equal, union_all
from watchstats.plans.staging import stage, stage_with_metrics
from watchstats.schema import SHORT_TEXT_LENGTH
from watchstats.streaming.changes import ChangeFeed
from watchstats.streaming.sinks import (
    SaveCallback,
    start_foreach_batch,
    open_or_create,
    stream_folder,
)

Feeds = Mapping[str, DataFrame]

# A state entry sets one of these columns. The entry with both null tracks the change feed version.
_KEY = ["id", "email"]


@dataclass(frozen=True)
class AccountState:
    """Configure the account data that a streaming query keeps in state.

    The state always includes `users`. `beside` names additional tables with one row per `id`, and
    `emails` enables account counts per email. Set `waits` if calls can be deferred until a parent
    arrives: they cannot query the state again, so their accounts are persisted in a table.
    """

    beside: tuple[str, ...] = ()
    emails: bool = True
    waits: bool = False

    def into_store(
        self,
        feeds: Feeds,
        name: str,
        store: str,
        initial: Database,
        apply: Callable[[Database, Feeds], Database],
        interval: str | None = None,
    ) -> StreamingQuery:
        """Commit `apply(db, calls)` for every micro-batch, passing only its non-empty feeds.

        In `db`, the state-backed tables contain only the rows needed by those calls or by waiting
        calls. `apply` may append to these tables and upsert into them.
        """
        tables = ("users", *self.beside)
        db = open_or_create(initial, store)
        change_feed = ChangeFeed(
            stream_folder(store, f"{name}_accounts"), tables, self._accounts
        )
        change_feed.catch_up(db)
        lookup_keys = (self._keys(calls) for calls in feeds.values())
        lookup_results = _merge_by_key(
            self._entries(change_feed.stream(db)), *lookup_keys
        )

        def apply_batch(db: Database, batch: DataFrame, save: SaveCallback) -> None:
            change_feed.catch_up(db)
            count_exprs = {feed: f"count({feed})" for feed in feeds}
            batch, metrics = stage_with_metrics(
                batch, **count_exprs, version="max(answer.latest.version)"
            )
            calls = {
                feed: _extract_by_tag(batch, feed) for feed in feeds if metrics[feed]
            }
            pending_changes = change_feed.since(db, metrics["version"] or 0)
            before = stage(
                self._needed(
                    db, calls, _extract_by_tag(batch, "answer"), pending_changes
                )
            )
            subset_db = persist_last_ids(db, "users").put(**self._tables(db, before))
            updated_db = apply(subset_db, calls) if calls else subset_db
            after = self._accounts(updated_db)
            if self.waits:
                waiting_ids = waiting_user_ids(updated_db).toDF("id").distinct()
                updated_db = updated_db.put(
                    **{HELD_ACCOUNTS: after.join(waiting_ids, "id", "left_semi")}
                )
            change_feed.record(save(updated_db.rebased(db, *tables)), before, after)

        streams = {**feeds, "answer": lookup_results}
        tagged = (df.selectExpr(f"struct(*) AS {tag}") for tag, df in streams.items())
        return start_foreach_batch(
            union_all(tagged, fill=True), name, store, apply_batch, interval
        )

    def _accounts(self, db: Database) -> DataFrame:
        accounts = db["users"]
        for name in self.beside:
            accounts = accounts.join(db[name], "id", "left")
        return accounts

    def _tables(self, db: Database, accounts: DataFrame) -> dict[str, DataFrame]:
        """Split the rows joined by `_accounts` back into their source tables."""
        tables = {"users": accounts.select(db.tables["users"].columns)}
        for name in self.beside:
            tables[name] = accounts.select(db.tables[name].columns).dropna(thresh=2)
        return tables

    def _entries(self, changes: DataFrame) -> DataFrame:
        """Convert changes to state entries: the `latest` row by id, a `holders` delta by email."""
        account_expr = (
            f"struct({', '.join(changes.drop('sign', 'version').columns)}) AS account"
        )
        entries = [
            changes.selectExpr("id", f"struct(version, sign, {account_expr}) AS latest")
        ]
        by_email = changes if self.emails else changes.filter("sign = 0")
        return union_all(
            [*entries, by_email.selectExpr("email", "sign AS holders")], fill=True
        )

    def _keys(self, calls: DataFrame) -> DataFrame:
        """Return the state keys to look up for the given calls."""
        keys = [("NULL", "NULL")]
        if "user_id" in calls.columns:
            keys.append(("user_id", "NULL"))
        if self.emails and "email" in calls.columns:
            keys.append(
                ("NULL", f"if(length(email) <= {SHORT_TEXT_LENGTH}, email, NULL)")
            )
        structs = (
            f"struct(bigint({id}) AS id, string({email}) AS email)"
            for id, email in keys
        )
        return calls.selectExpr(f"inline(array({', '.join(structs)}))")

    def _needed(
        self,
        db: Database,
        calls: Feeds,
        lookup_results: DataFrame,
        pending_changes: DataFrame | None,
    ) -> DataFrame:
        """Return the accounts the calls reference, plus placeholders for emails others use."""
        sources = (
            [lookup_results]
            if pending_changes is None
            else [lookup_results, self._entries(pending_changes)]
        )
        if self.waits and HELD_ACCOUNTS in db:
            held_accounts = db[HELD_ACCOUNTS].selectExpr(
                "*", "1L AS sign", "0L AS version"
            )
            sources.append(self._entries(held_accounts).filter("id IS NOT NULL"))
        waiting_ids = waiting_user_ids(db if self.waits else Database(db.spark))
        key_dfs = map(self._keys, [*calls.values(), waiting_ids])
        entries = (
            _merge_by_key(*sources) if len(sources) > 1 else lookup_results
        ).alias("entry")
        lookup_keys = union_all(key_dfs).distinct().alias("wanted")
        entries = entries.join(
            lookup_keys, null_safe_equal("entry", "wanted", _KEY), "left_semi"
        )
        if not self.emails:
            return entries.filter("latest.sign > 0").select("latest.account.*")
        entries = stage(entries)
        accounts = entries.filter("latest.sign > 0").select("latest.account.*")
        holder_deltas = accounts.selectExpr("email", "-1 AS holders")
        other_holders = (
            entries.select("email", "holders")
            .union(holder_deltas)
            .groupBy("email")
            .sum()
        )
        # Each placeholder needs its own id. These synthetic ids are far below any assigned id.
        placeholders = other_holders.filter("`sum(holders)` > 0").selectExpr(
            f"shiftrightunsigned(xxhash64(email), 2) + {-(2**63)}L AS id", "email"
        )
        return union_all([accounts, placeholders], fill=True)


def _merge_by_key(*entries: DataFrame) -> DataFrame:
    """Aggregate entries to one row per key.

    On streams this defines the keyed state. On a batch of its output, it merges in further entries.
    """
    aggregates = F.max("latest").alias("latest"), F.sum("holders").alias("holders")
    return union_all(entries, fill=True).groupBy(_KEY).agg(*aggregates)


def _extract_by_tag(batch: DataFrame, tag: str) -> DataFrame:
    return batch.filter(f"{tag} IS NOT NULL").select(f"{tag}.*")
