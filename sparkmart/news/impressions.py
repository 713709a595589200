"""Impressions (page loads), their items, and readers' click history from before the log period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.dates import parse_12h_timestamp, utc_date
from sparkmart.functions.text import split_on_spaces
from sparkmart.operators.dedupe import last_per_key

# Matches a space followed by a token whose click label is exactly 1. Captures the article id.
_CLICKED_TOKEN = " ([^ -]*+)-1(?![^ -])"

_IMPRESSION_COLUMNS = ("impression_key", "user_id", "impression_ts", "impression_date")


def news_impressions(raw_behaviors: DataFrame) -> DataFrame:
    """Return impressions that have a user id and a valid timestamp, keeping duplicates.

    Impression ids restart in each split, so the key combines the split and the id.
    """
    # explode blocks predicate pushdown, which would otherwise parse every timestamp twice.
    return (
        raw_behaviors.filter(F.col("user_id") != "")
        .withColumn("impression_ts", F.explode(F.array(parse_12h_timestamp("time"))))
        .filter(F.col("impression_ts").isNotNull())
        .select(
            F.concat_ws("-", "split", "impression_id").alias("impression_key"),
            "split",
            "user_id",
            "impression_ts",
            utc_date("impression_ts").alias("impression_date"),
            F.nullif("history", F.lit("")).alias("history"),
            "impressions",
        )
    )


def quarantined_impressions(raw_behaviors: DataFrame) -> DataFrame:
    """Return raw rows with unparseable timestamps so they can be fixed and resubmitted."""
    invalid_rows = raw_behaviors.filter(parse_12h_timestamp("time").isNull())
    return invalid_rows.withColumn("reason", F.lit("invalid_time"))


def impression_items(impressions: DataFrame, *keep: str) -> DataFrame:
    """Explode impressions into one row per article shown, passing through the ``keep`` columns.

    A token such as 'N12-1' is an article id and a click label. ``clicked`` is null without a label.
    """
    token = F.col("token")
    label = F.substring_index(F.substring_index(token, "-", 2), "-", -1)
    return (
        impressions.withColumn("token", F.explode(F.split("impressions", " ")))
        .filter(token != "")
        .select(
            *_IMPRESSION_COLUMNS,
            F.substring_index(token, "-", 1).alias("news_id"),
            F.when(token.contains("-"), label == "1").alias("clicked"),
            *keep,
        )
    )


def clicked_items(impressions: DataFrame) -> DataFrame:
    """Return the clicked rows of ``impression_items`` without exploding the many unclicked ones."""
    tokens = F.concat(F.lit(" "), "impressions")
    news_id = F.explode(F.regexp_extract_all(tokens, F.lit(_CLICKED_TOKEN), 1))
    return impressions.select(
        *_IMPRESSION_COLUMNS, news_id.alias("news_id"), F.lit(True).alias("clicked")
    )


def with_impression_counts(impressions: DataFrame) -> DataFrame:
    """Add ``articles_shown`` and ``clicks`` counts to each impression.

    The counts match ``impression_items`` but avoid exploding to one row per article.
    """
    articles_shown = F.size(split_on_spaces("impressions"))
    clicks = F.regexp_count(F.concat(F.lit(" "), "impressions"), F.lit(_CLICKED_TOKEN))
    return impressions.withColumns({"articles_shown": articles_shown, "clicks": clicks})


def non_empty_impressions(impressions: DataFrame) -> DataFrame:
    """Return impressions that showed at least one article, with article and click counts."""
    return with_impression_counts(impressions.filter(F.trim("impressions") != ""))


def shown_and_click_aggregates() -> list[Column]:
    """Return the ``times_shown`` and ``clicks`` aggregate expressions for ``impression_items``."""
    return [F.count("*").alias("times_shown"), F.count_if("clicked").alias("clicks")]


def click_through_rate(shown_column: str = "times_shown") -> Column:
    """Return ``clicks`` divided by ``shown_column``, or null if nothing was shown."""
    return F.try_divide("clicks", shown_column).alias("click_through_rate")


def reader_history(impressions: DataFrame) -> DataFrame:
    """Explode each reader's latest history into one row per pre-log click; rank 1 is the newest."""
    order_by = ["impression_ts", "impression_key", "history"]
    histories = impressions.filter(F.col("history").isNotNull()).select(
        "user_id", *order_by
    )
    newest_first = F.posexplode(F.reverse(split_on_spaces("history")))
    return (
        last_per_key(histories, ["user_id"], order_by)
        .select("user_id", newest_first.alias("index", "news_id"))
        .select(
            "user_id",
            "news_id",
            (F.col("index").cast("long") + 1).alias("recency_rank"),
        )
    )


def union_reader_clicks(items: DataFrame, history: DataFrame) -> DataFrame:
    """Union clicks from the impression log with readers' click history.

    Logged clicks have ``clicked_at``; history clicks have ``recency_rank`` and ``is_past`` true.
    """
    logged_clicks = items.filter("clicked").select(
        "user_id", "news_id", F.col("impression_ts").alias("clicked_at")
    )
    all_clicks = logged_clicks.unionByName(history, allowMissingColumns=True)
    return all_clicks.withColumn("is_past", F.col("recency_rank").isNotNull())
