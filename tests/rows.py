"""Builders for input rows. All IDs, names and text in the tests are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkmart.sources.schemas import INPUT_SCHEMAS, NEWS_FIELDS


def to_epoch_micros(moment: str) -> int:
    """Convert an ISO timestamp, interpreted as UTC, to microseconds since the Unix epoch."""
    elapsed = datetime.fromisoformat(moment).replace(
        tzinfo=UTC
    ) - datetime.fromtimestamp(0, UTC)
    return elapsed // timedelta(microseconds=1)


def item(
    name: str | None, category: str | None = "Home", price: float | None = 10.0
) -> dict:
    """Build a line item with a quantity of 1."""
    return {
        "item_name": name,
        "item_category": category,
        "price_in_usd": price,
        "quantity": 1,
    }


def make_event(
    user: str,
    moment: str,
    name: str = "page_view",
    session: int | None = 1,
    tag: tuple[str | None, ...] = (),
    won_by: tuple[str | None, str | None] = ("findly", "organic"),
    **overrides,
) -> dict:
    """Build an event row.

    ``tag`` is the event's (source, medium, campaign); ``overrides`` replace default column values.
    """
    params = [
        {"key": key, "value": {"string_value": value}}
        for key, value in zip(("source", "medium", "campaign"), tag)
    ]
    if session is not None:
        params.append({"key": "ga_session_id", "value": {"int_value": session}})
        params.append({"key": "ga_session_number", "value": {"int_value": session}})
    return {
        "user_pseudo_id": user,
        "event_date": moment[:10].replace("-", ""),
        "event_timestamp": to_epoch_micros(moment),
        "event_name": name,
        "event_params": params,
        "device": {"category": "desktop"},
        "traffic_source": dict(zip(("source", "medium"), won_by)),
        "received_timestamp": to_epoch_micros(moment),
        **overrides,
    }


def make_purchase(
    user: str,
    moment: str,
    order_id: str | None,
    revenue: float | None,
    *items: dict,
    **kwargs,
) -> dict:
    """Build a purchase event row."""
    ecommerce = {"transaction_id": order_id, "purchase_revenue_in_usd": revenue}
    return make_event(
        user, moment, "purchase", ecommerce=ecommerce, items=list(items), **kwargs
    )


def make_article(
    news_id: str, category: str = "sports", split: str = "train", **fields: str
) -> dict:
    """Build a raw article row."""
    defaults = dict.fromkeys(NEWS_FIELDS, "") | {"title": f"About {news_id}"}
    return defaults | {
        "news_id": news_id,
        "category": category,
        "split": split,
        **fields,
    }


def make_impression(
    user_id: str,
    time: str,
    impressions: str,
    history: str = "",
    impression_id: str = "1",
    split: str = "train",
) -> dict:
    """Build a raw impression row."""
    return {
        "impression_id": impression_id,
        "user_id": user_id,
        "time": time,
        "history": history,
        "impressions": impressions,
        "split": split,
    }


def make_embedding(*values: float | None) -> list[float | None]:
    """Build an embedding by zero-padding ``values`` to 64 dimensions."""
    return [*values, *[0.0] * (64 - len(values))]


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table using the input table's declared schema."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_as_dict(df: DataFrame, key_cols: str, value_cols: str) -> dict:
    """Collect a DataFrame into a dictionary, asserting that the keys are unique.

    ``key_cols`` and ``value_cols`` each hold one or more space-separated column names.
    """

    def get_values(row, columns: str):
        values = tuple(row[name] for name in columns.split())
        return values if len(values) > 1 else values[0]

    rows = df.collect()
    result = {get_values(row, key_cols): get_values(row, value_cols) for row in rows}
    assert len(result) == len(rows), f"'{key_cols}' is not a key"
    return result
