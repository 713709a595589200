"""Incremental order and session tables that stay exact with late and out-of-order events.

A merge recomputes only the orders and sessions affected by new events. Merges are versioned and
idempotent, so a version can safely be retried after an interruption.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators.dedupe import first_per_key
from sparkmart.params import DEFAULT_PARAMS, Params
from sparkmart.shop.events import (
    EVENT_KEY_COLUMNS,
    PURCHASE,
    period_events,
    with_event_ids,
)
from sparkmart.shop.orders import ORDER_PRECEDENCE, extract_orders
from sparkmart.shop.sessions import (
    SESSION_KEY_COLUMNS,
    build_session_rows,
    merge_activity,
    session_activity,
    shopper_visits,
)
from sparkmart.sources.change_table import (
    DELETED_COLUMN,
    ChangeTable,
    PartitionLayout,
    weekly_layout,
)
from sparkmart.sources.files import join_path, read_json, write_json
from sparkmart.sources.scratch import cached

_SESSION_KEY = [*SESSION_KEY_COLUMNS, "ga_session_id"]
_ORDER_KEY = [*_SESSION_KEY, "transaction_key"]
_ORDER_BUCKETS = 16

# Columns in the session overview, in addition to session_key.
_OVERVIEW_COLUMNS = (
    "user_pseudo_id",
    "session_start_ts",
    "session_date",
    "channel_group",
    "campaign",
    "events",
    "reached_add_to_cart",
    "reached_checkout",
    "transactions",
    "revenue_usd",
)


class OrderStore:
    """Incremental ``shop_purchases`` table; an earlier-timestamped duplicate replaces its order."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        path = join_path(base_dir, "purchase_events")
        event_key = [*EVENT_KEY_COLUMNS, "event_id"]
        self._events = ChangeTable(
            spark, path, event_key, weekly_layout("event_timestamp")
        )
        # Bucket fallback keys (event IDs) separately so they don't widen transaction ID ranges.
        key = F.col("transaction_key")
        bucket = F.when(key.contains(f"-{PURCHASE}-"), _ORDER_BUCKETS).otherwise(
            F.pmod(F.xxhash64(key), F.lit(_ORDER_BUCKETS))
        )
        layout = PartitionLayout(bucket, "transaction_key")
        self.orders = ChangeTable(
            spark, join_path(base_dir, "orders"), ["transaction_key"], layout
        )

    def merge(self, events: DataFrame, version: int) -> None:
        """Merge new flattened events into the orders table."""
        with self.merging(events, version):
            pass

    @contextmanager
    def merging(self, events: DataFrame, version: int) -> Iterator[DataFrame]:
        """Merge events, then yield the upserted orders and tombstones for their previous rows."""
        purchases = events.filter(F.col("event_name") == PURCHASE).drop("items")
        is_initial_load = not self.orders.versions(before=version)
        if not is_initial_load:
            # Sequence numbers depend on all events with the same key, so renumber stored ones too.
            stored = self._events.read(
                before=version, matching=purchases.select(*EVENT_KEY_COLUMNS)
            )
            purchases = purchases.unionByName(stored.drop("event_id"))
        with cached(purchases):
            self._events.commit(with_event_ids(purchases), version)

        incoming = extract_orders(self._events.changes(version)).withColumn(
            DELETED_COLUMN, F.lit(False)
        )
        with cached(
            incoming.limit(0) if is_initial_load else self._standing(incoming, version)
        ) as existing:
            precedence = [DELETED_COLUMN, *ORDER_PRECEDENCE]
            upserts = first_per_key(
                incoming.unionByName(existing), ["transaction_key"], precedence
            )
            self.orders.commit(upserts, version)
            yield upserts.unionByName(existing.withColumn(DELETED_COLUMN, F.lit(True)))

    def _standing(self, incoming: DataFrame, version: int) -> DataFrame:
        """Return the stored orders that conflict with ``incoming`` orders.

        An order whose source event was just renumbered is stale and becomes a tombstone, which
        survives deduplication only if no other row has the same key.
        """
        keys = incoming.select(F.explode(F.array("transaction_key", "event_id")))
        existing = self.orders.read(
            before=version, matching=keys.toDF("transaction_key")
        )
        renumbered = incoming.select("event_id", F.lit(True).alias(DELETED_COLUMN))
        return existing.join(renumbered, "event_id", "left").fillna(
            {DELETED_COLUMN: False}
        )


class SessionStore:
    """Incremental ``shop_sessions`` table that accepts late-arriving events.

    Session IDs are start times in epoch seconds, so the tables are partitioned by the ID's week.
    A merge reads only the partitions of affected sessions, however late their events arrive.
    IDs that are not timestamps still merge correctly, but partition pruning is less effective.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._folder = base_dir
        self._order_store = OrderStore(spark, base_dir)
        layout = weekly_layout("ga_session_id", units_per_second=1)
        self._orders = ChangeTable(
            spark, join_path(base_dir, "session_orders"), _ORDER_KEY, layout
        )
        self.sessions = ChangeTable(
            spark, join_path(base_dir, "sessions"), _SESSION_KEY, layout
        )

    def merge(self, events: DataFrame, version: int) -> None:
        """Merge new flattened events into the orders table, then the sessions table."""
        with self._order_store.merging(events, version) as changes:
            updates_session_id = F.substring_index("session_key", ".", -1).cast("long")
            updates = changes.withColumn("ga_session_id", updates_session_id).filter(
                updates_session_id.isNotNull()
            )
            updates = updates.select(*_ORDER_KEY, "revenue_usd", DELETED_COLUMN)
            self._orders.commit(
                first_per_key(updates, _ORDER_KEY, [DELETED_COLUMN]), version
            )

        with cached(session_activity(shopper_visits(events))) as incoming:
            activity, affected_keys = incoming, None
            if self.sessions.versions(before=version):
                order_session_keys = self._orders.changes(version).select(*_SESSION_KEY)
                affected_keys = incoming.select(*_SESSION_KEY).union(order_session_keys)
                existing = self.sessions.read(before=version, matching=affected_keys)
                activity = merge_activity(
                    incoming.unionByName(existing.select(incoming.columns))
                )
            orders = self._orders.read(before=version + 1, matching=affected_keys)
            sessions = build_session_rows(activity, orders, "first_event", "first_tag")
            self.sessions.commit(sessions, version)

    def refresh(
        self,
        log: DataFrame,
        received_before: datetime | None = None,
        params: Params = DEFAULT_PARAMS,
    ) -> None:
        """Merge log rows received since the last refresh, up to ``received_before`` if given.

        The high-water mark is checkpointed before each merge, so an interrupted refresh is first
        completed with the same rows, and no row is merged twice. Rows must not be added to the
        log with an arrival time below an existing high-water mark.
        """
        version = self.sessions.next_version()
        if self.arrival_bound(version) is not None:
            self._merge_arrivals(log, version, params)
            version += 1
        if received_before is None:
            cutoff = log.agg(F.max("received_timestamp") + 1).first()[0] or 0
        else:
            cutoff = (received_before - datetime.fromtimestamp(0, UTC)) // timedelta(
                microseconds=1
            )
        if version == 0 or cutoff > self.arrival_bound(version - 1):
            write_json(
                self._spark, self._bound_path(version), {"received_before": cutoff}
            )
            self._merge_arrivals(log, version, params)

    def arrival_bound(self, version: int) -> int | None:
        """Return a refresh's exclusive high-water mark in microseconds, or None if not started."""
        checkpoint = read_json(self._spark, self._bound_path(version))
        return checkpoint["received_before"] if checkpoint else None

    def overview(self, before: int | None = None) -> DataFrame:
        """Return each stored session's start time, channel, funnel stage and revenue."""
        return self.sessions.read(before).select("session_key", *_OVERVIEW_COLUMNS)

    def changes_since(self, version: int) -> DataFrame:
        """Return the overview with each row's change type (``action``) from ``version`` onward."""
        # Round revenue so floating-point error from re-aggregation is not reported as an update.
        values = F.struct(*_OVERVIEW_COLUMNS).withField(
            "revenue_usd", F.round("revenue_usd", 6)
        )
        previous = self.overview(before=version).select(
            "session_key", values.alias("earlier")
        )
        action = (
            F.when(F.isnull("earlier"), "inserted")
            .when(F.col("earlier") == values, "unchanged")
            .otherwise("updated")
        )
        joined = self.overview().join(previous, "session_key", "left")
        return joined.withColumn("action", action).drop("earlier")

    def _merge_arrivals(self, log: DataFrame, version: int, params: Params) -> None:
        received_ts = F.col("received_timestamp")
        batch = log.filter(received_ts < self.arrival_bound(version))
        if version > 0:
            batch = batch.filter(received_ts >= self.arrival_bound(version - 1))
        period = {"start_date": params.start_date, "end_date": params.end_date}
        self.merge(period_events(batch, **period), version)

    def _bound_path(self, version: int) -> str:
        return join_path(self._folder, "arrivals", f"{version:08d}.json")
