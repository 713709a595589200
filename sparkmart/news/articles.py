"""The article catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.text import descending_sort_key
from sparkmart.operators.joins import lookup
from sparkmart.sources.schemas import NEWS_FIELDS

UNKNOWN = "(unknown)"

_CATEGORY_COLUMNS = ("category", "subcategory")


def news_articles(raw_news: DataFrame) -> DataFrame:
    """Deduplicate articles by ``news_id`` and convert empty fields, except the title, to null.

    The train split takes precedence over dev; ties go to the version whose content sorts first.
    """
    fields = NEWS_FIELDS[1:]
    split_priority = descending_sort_key("split")
    # Both aggregates select the same version. Models that need only the category columns use the
    # first, so column pruning avoids reading and shuffling the text columns.
    deduplicated = (
        raw_news.filter(F.col("news_id") != "")
        .groupBy("news_id")
        .agg(
            F.min(F.struct(split_priority, *_CATEGORY_COLUMNS)).alias("filing"),
            F.min(F.struct(split_priority, *fields)).alias("whole"),
        )
    )

    def extract_field(field: str) -> Column:
        text = F.col(
            f"filing.{field}" if field in _CATEGORY_COLUMNS else f"whole.{field}"
        )
        return (text if field == "title" else F.when(text != "", text)).alias(field)

    return deduplicated.select("news_id", *map(extract_field, fields))


def with_category(df: DataFrame, articles: DataFrame) -> DataFrame:
    """Add category and subcategory, using '(unknown)' for null values and unmatched articles.

    A shuffle hash join builds its hash table from the article categories and streams the much
    larger input, which a sort-merge join would have to buffer and sort.
    """
    categories = articles.select("news_id", *_CATEGORY_COLUMNS).hint("shuffle_hash")
    return lookup(df, categories, ["news_id"]).fillna(UNKNOWN, list(_CATEGORY_COLUMNS))


def article_text() -> Column:
    """Concatenate an article's title and abstract."""
    return F.concat("title", F.lit(". "), F.coalesce("abstract", F.lit("")))
