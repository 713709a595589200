"""Flatten the nested event log and assign deterministic keys."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.events import event_param
from sparkmart.operators.sequences import with_repeat_number, with_row_number
from sparkmart.params import DEFAULT_PARAMS
from sparkmart.sources.scratch import materialize

PAGE_VIEW = "page_view"
VIEW_ITEM = "view_item"
ADD_TO_CART = "add_to_cart"
BEGIN_CHECKOUT = "begin_checkout"
PURCHASE = "purchase"

# Not unique: events that share this key are distinguished by a sequence number.
EVENT_KEY_COLUMNS = ("user_pseudo_id", "event_timestamp", "event_name")


def _event_date() -> Column:
    return F.try_to_date("event_date", "yyyyMMdd")


def has_valid_date() -> Column:
    """Return a predicate for log rows whose ``event_date`` parses as a valid date."""
    return _event_date().isNotNull()


def in_period(start_date: date, end_date: date) -> Column:
    """Return a predicate for log rows with a valid date in the inclusive date range.

    An IN list of raw date strings enables shard and row group pruning and avoids date parsing.
    """
    days = map(
        date.fromordinal, range(start_date.toordinal(), end_date.toordinal() + 1)
    )
    date_literals = ", ".join(f"'{day:%Y%m%d}'" for day in days)
    return F.expr(f"event_date IN ({date_literals})") if date_literals else F.lit(False)


def flatten_events(log: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten each log row, passing through ``items`` and ``extra_columns``.

    The transformation is stateless, so it supports both batch and streaming DataFrames.
    """
    params = F.col("event_params")
    session_id = event_param(params, "ga_session_id", "int")
    # Count a single item field so nested column pruning applies when only the count is needed.
    item_count = F.zeroifnull(F.array_size("items.quantity")).cast("long")
    return log.select(
        F.concat("user_pseudo_id", F.lit("."), session_id.cast("string")).alias(
            "session_key"
        ),
        _event_date().alias("event_date"),
        F.timestamp_micros("event_timestamp").alias("event_ts"),
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "user_id",
        session_id.alias("ga_session_id"),
        event_param(params, "ga_session_number", "int").alias("ga_session_number"),
        event_param(params, "page_location").alias("page_location"),
        event_param(params, "source").alias("event_source"),
        event_param(params, "medium").alias("event_medium"),
        event_param(params, "campaign").alias("event_campaign"),
        F.col("device.category").alias("device_category"),
        "geo.country",
        F.col("traffic_source.source").alias("first_touch_source"),
        F.col("traffic_source.medium").alias("first_touch_medium"),
        F.col("traffic_source.name").alias("first_touch_campaign"),
        "ecommerce.transaction_id",
        F.col("ecommerce.purchase_revenue_in_usd").alias("purchase_revenue_usd"),
        "ecommerce.total_item_quantity",
        item_count.alias("item_count"),
        "items",
        *extra_columns,
    )


def period_events(
    log: DataFrame,
    *,
    start_date: date = DEFAULT_PARAMS.start_date,
    end_date: date = DEFAULT_PARAMS.end_date,
) -> DataFrame:
    """Return flattened events for the reporting period without generating ``event_id``."""
    return flatten_events(log.filter(in_period(start_date, end_date)))


def with_event_ids(
    events: DataFrame, number_rows: Callable[..., DataFrame] = with_row_number
) -> DataFrame:
    """Add a unique ``event_id``: user, timestamp, event name and sequence number, joined by '-'.

    Events with the same key are ordered by their remaining columns (alphabetically by column
    name, with ``items`` last), so IDs do not depend on the log's write or read order.
    """
    columns = events.columns
    sort_keys = sorted(
        set(columns) - set(EVENT_KEY_COLUMNS), key=lambda name: (name == "items", name)
    )
    numbered = number_rows(events, EVENT_KEY_COLUMNS, sort_keys, "number")
    return numbered.select(
        F.concat_ws("-", *EVENT_KEY_COLUMNS, "number").alias("event_id"), *columns
    )


def purchase_events(events: DataFrame) -> DataFrame:
    """Extract purchase events in a single scan and assign IDs to those events only."""
    purchases = events.filter(F.col("event_name") == PURCHASE).drop("event_id")
    return with_event_ids(materialize(purchases))


def shop_events_flat(
    log: DataFrame,
    *,
    start_date: date = DEFAULT_PARAMS.start_date,
    end_date: date = DEFAULT_PARAMS.end_date,
) -> DataFrame:
    """Return the reporting period's events, including duplicates, with event and session keys.

    ``session_key`` is null for events without a session ID; they count toward user metrics but
    not session metrics. Events with a unique key stay in log order, which keeps a session's
    events colocated so downstream steps can partially aggregate them before a shuffle.
    """
    events = period_events(log, start_date=start_date, end_date=end_date)
    return with_event_ids(events, with_repeat_number)
