"""Streaming jobs over the shop's event log."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sparkmart.functions.dates import MICROS_PER_HOUR, MICROS_PER_MINUTE
from sparkmart.functions.numbers import total
from sparkmart.operators.joins import lookup
from sparkmart.shop.events import (
    BEGIN_CHECKOUT,
    PURCHASE,
    flatten_events,
    has_valid_date,
    in_period,
)
from sparkmart.shop.incremental import OrderStore, SessionStore
from sparkmart.sources.change_table import DELETED_COLUMN, ChangeTable, weekly_layout
from sparkmart.sources.tables import stream_table
from sparkmart.streaming.job import StreamJob, append_to_table, merge_each_batch


class _ShopJob(StreamJob):
    source = "shop_events"

    def in_period(self) -> Column:
        """Return a predicate matching log rows in the reporting period."""
        return in_period(self.params.start_date, self.params.end_date)

    def flat_events(self, stream: DataFrame, *extra_columns: str) -> DataFrame:
        """Flatten events in the reporting period, retaining ``extra_columns`` from the log."""
        return flatten_events(stream.filter(self.in_period()), *extra_columns)


class EventIngest(_ShopJob):
    """Writes flattened events to ``events``, partitioned by date, and rejects to ``set_aside``."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        reason = F.when(has_valid_date(), "outside_period").otherwise("invalid_date")
        rejected = stream.filter(~self.in_period().eqNullSafe(True)).withColumn(
            "reason", reason
        )
        return {
            "events": append_to_table(
                self._flat(stream), self.path("events")
            ).partitionBy("event_date"),
            "set_aside": append_to_table(rejected, self.path("set_aside")),
        }

    def events(self) -> DataFrame:
        """Read the ingested events."""
        schema = self._flat(stream_table(self.spark, self.data_dir, self.source)).schema
        return self.spark.read.schema(schema).parquet(self.path("events"))

    def result(self) -> DataFrame:
        """Return total, sessionless and late (over an hour) event counts by date and event name."""
        delay = F.col("received_timestamp") - F.col("event_timestamp")
        return (
            self.events()
            .groupBy("event_date", "event_name")
            .agg(
                F.count("*").alias("events"),
                F.count_if(F.isnull("session_key")).alias("events_without_session"),
                F.count_if(delay > MICROS_PER_HOUR).alias("late_events"),
                F.sum("item_count").alias("item_lines"),
                F.max("event_ts").alias("last_event_ts"),
            )
        )

    def _flat(self, stream: DataFrame) -> DataFrame:
        return self.flat_events(stream, "received_timestamp")


class DailyRevenue(_ShopJob):
    """Upserts orders. A late duplicate with an earlier event time can change an order's date."""

    @cached_property
    def store(self) -> OrderStore:
        """The stored orders."""
        return OrderStore(self.spark, self.state_dir)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        purchases = self.flat_events(stream).filter(F.col("event_name") == PURCHASE)
        return {"orders": merge_each_batch(purchases.drop("items"), self.store.merge)}

    def result(self) -> DataFrame:
        """Return daily order counts, revenue and counts of orders with no known transaction ID."""
        is_unidentified = F.col("transaction_key") == F.col("event_id")
        return (
            self.store.orders.read()
            .groupBy("purchase_date")
            .agg(
                F.count("*").alias("transactions"),
                total("revenue_usd").alias("revenue_usd"),
                F.count_if(is_unidentified).alias("unidentified_orders"),
            )
        )


class Sessions(_ShopJob):
    """Upserts sessions, which are defined by session key rather than by an inactivity gap."""

    @cached_property
    def store(self) -> SessionStore:
        """The stored sessions and their orders."""
        return SessionStore(self.spark, self.state_dir)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        events = self.flat_events(stream).drop("items")
        return {"sessions": merge_each_batch(events, self.store.merge)}

    def result(self) -> DataFrame:
        """Return each session's start time, channel, funnel stage and revenue."""
        return self.store.overview()


class AbandonedCheckouts(_ShopJob):
    """Tracks checkouts not followed by a purchase from the same user within 30 minutes.

    Events are bucketed into time slots of that length, and only each user's first and last
    purchase per slot are stored. A checkout is matched against the last purchase in its own slot
    and the first in the next, so it joins to at most two rows, however active the user is.
    """

    wait_micros = 30 * MICROS_PER_MINUTE

    _SLOT = ("user_pseudo_id", "slot")
    _CHECKOUT = (*_SLOT, "event_timestamp")

    @cached_property
    def purchase_slots(self) -> ChangeTable:
        """The table of first and last purchase timestamps per user and slot."""
        return ChangeTable(
            self.spark, self.path("purchase_slots"), self._SLOT, weekly_layout("slot")
        )

    @cached_property
    def abandoned(self) -> ChangeTable:
        """The table of checkouts with no matching purchase yet."""
        path = self.path("abandoned_checkouts")
        return ChangeTable(self.spark, path, self._CHECKOUT, weekly_layout("slot"))

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        event_name = F.col("event_name")
        micros = F.col("event_timestamp")
        filtered = self.flat_events(stream).filter(
            event_name.isin(BEGIN_CHECKOUT, PURCHASE)
        )
        bucketed = filtered.withColumn(
            "slot", micros - F.pmod(micros, F.lit(self.wait_micros))
        )
        events = bucketed.select(*self._CHECKOUT, "event_name", "item_count")
        return {"checkouts": merge_each_batch(events, self._merge)}

    def result(self) -> DataFrame:
        """Return abandoned checkouts, including those whose 30-minute window is still open."""
        checkout_ts = F.timestamp_micros("event_timestamp").alias("checkout_ts")
        return self.abandoned.read().select("user_pseudo_id", checkout_ts, "item_count")

    def _merge(self, events: DataFrame, version: int) -> None:
        event_name = F.col("event_name")
        self._record_purchases(
            events.filter(event_name == PURCHASE).select(*self._CHECKOUT), version
        )
        checkouts = events.filter(event_name == BEGIN_CHECKOUT).select(
            *self._CHECKOUT, "item_count"
        )
        slot_keys = None
        if self.abandoned.versions(before=version):
            # A new purchase can match stored checkouts in its own slot and the previous one.
            stored = self.abandoned.read(
                before=version, matching=self._slots_around(events, -1, 0)
            )
            checkouts = checkouts.unionByName(stored)
            slot_keys = self._slots_around(events, -1, 0, 1)
        checkouts = checkouts.groupBy(*self._CHECKOUT).agg(
            F.max("item_count").alias("item_count")
        )
        slots = self.purchase_slots.read(before=version + 1, matching=slot_keys)
        self.abandoned.commit(self._mark_settled(checkouts, slots), version)

    def _record_purchases(self, purchases: DataFrame, version: int) -> None:
        if self.purchase_slots.versions(before=version):
            stored = self.purchase_slots.read(
                before=version, matching=purchases.select(*self._SLOT)
            )
            stored_timestamps = stored.select(
                *self._SLOT, F.explode(F.array("first", "last"))
            )
            purchases = purchases.union(stored_timestamps)
        slots = purchases.groupBy(*self._SLOT).agg(
            F.min("event_timestamp").alias("first"),
            F.max("event_timestamp").alias("last"),
        )
        self.purchase_slots.commit(slots, version)

    def _slots_around(self, events: DataFrame, *offsets: int) -> DataFrame:
        slots = F.array(
            *[F.col("slot") + offset * self.wait_micros for offset in offsets]
        )
        return events.select("user_pseudo_id", F.explode(slots).alias("slot"))

    def _mark_settled(self, checkouts: DataFrame, slots: DataFrame) -> DataFrame:
        same_slot = slots.drop("first")
        next_slot = slots.drop("last").withColumn(
            "slot", F.col("slot") - self.wait_micros
        )
        start_ts = F.col("event_timestamp")
        is_converted = (F.col("last") >= start_ts) | (
            F.col("first") <= start_ts + self.wait_micros
        )
        return lookup(
            lookup(checkouts, same_slot, self._SLOT), next_slot, self._SLOT
        ).select(
            *checkouts.columns,
            F.coalesce(is_converted, F.lit(False)).alias(DELETED_COLUMN),
        )
