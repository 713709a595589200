"""Content engagement metrics by article, category and named entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.numbers import totals
from sparkmart.functions.sketches import distinct_estimate
from sparkmart.news.articles import with_category
from sparkmart.news.impressions import click_through_rate, shown_and_click_aggregates
from sparkmart.operators.joins import lookup
from sparkmart.sources.scratch import materialize

_CATEGORY_COLUMNS = ["category", "subcategory"]
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def article_engagement(articles: DataFrame, items: DataFrame) -> DataFrame:
    """Count how often each article was shown and clicked, including articles never shown."""
    return (
        articles.join(
            items.groupBy("news_id").agg(*shown_and_click_aggregates()),
            "news_id",
            "left",
        )
        .fillna(0, ["times_shown", "clicks"])
        .select(
            "news_id",
            "category",
            "title",
            "times_shown",
            "clicks",
            click_through_rate(),
        )
    )


def category_performance(
    items: DataFrame, history: DataFrame, articles: DataFrame
) -> DataFrame:
    """Aggregate times shown, clicks, readers and history clicks by category and subcategory."""
    # Readers rarely see an article twice, so pre-aggregating the items would not reduce them.
    # The per-article and per-reader counts use the same columns, so they reuse the join's shuffle.
    categorized_items = with_category(items, articles)
    times_shown = F.count("user_id") + F.count_if(F.isnull("user_id"))
    article_counts = categorized_items.groupBy(*_CATEGORY_COLUMNS, "news_id").agg(
        times_shown.alias("times_shown"), F.count_if("clicked").alias("clicks")
    )
    history_counts = history.groupBy("news_id").agg(
        F.count("*").alias("history_clicks")
    )
    volume = (
        article_counts.unionByName(
            with_category(history_counts, articles), allowMissingColumns=True
        )
        .groupBy(*_CATEGORY_COLUMNS)
        .agg(
            F.count("times_shown").alias("articles_shown_distinct"),
            *totals("times_shown", "clicks", "history_clicks"),
        )
    )
    reach = (
        categorized_items.groupBy(*_CATEGORY_COLUMNS, "user_id")
        .agg(F.bool_or("clicked").alias("clicked"))
        .groupBy(*_CATEGORY_COLUMNS)
        .agg(
            F.count("*").alias("readers_shown"),
            F.count_if("clicked").alias("readers_clicked"),
        )
    )
    metrics = volume.join(reach, _CATEGORY_COLUMNS, "left").fillna(
        0, ["readers_shown", "readers_clicked"]
    )
    return metrics.select(
        *_CATEGORY_COLUMNS,
        "articles_shown_distinct",
        "times_shown",
        "clicks",
        click_through_rate(),
        "readers_shown",
        "readers_clicked",
        "history_clicks",
    )


def approx_category_reach(items: DataFrame, articles: DataFrame) -> DataFrame:
    """Estimate distinct readers and articles per category and subcategory in a single pass."""
    user_id = F.col("user_id")
    return (
        with_category(items, articles)
        .groupBy(*_CATEGORY_COLUMNS)
        .agg(
            *shown_and_click_aggregates(),
            distinct_estimate(user_id).alias("approx_readers_shown"),
            distinct_estimate(F.when(F.col("clicked"), user_id)).alias(
                "approx_readers_clicked"
            ),
            distinct_estimate(F.col("news_id")).alias("approx_articles_shown"),
        )
    )


def entity_labels(entities: Column | str) -> Column:
    """Extract non-empty string labels from a JSON array of entities; invalid input yields []."""
    # from_json ignores trailing content. To detect it, wrap the input in an outer array and require
    # a sentinel as the next element. The sentinel is the input's own hash, so it cannot be forged.
    sentinel = F.md5(entities)
    wrapped_json = F.concat(
        F.lit("["), entities, F.lit(',[{"Label":"'), sentinel, F.lit('"}]]')
    )
    # A variant preserves JSON types, whereas a string field would coerce numbers into labels.
    parsed = F.from_json(
        wrapped_json, "array<array<struct<Label: variant>>>", _STRICT_JSON
    )

    def extract_labels(arrays: Column) -> Column:
        objects = F.get(arrays, 0)
        trailer = F.get(F.get(arrays, 1), 0)
        is_valid = (trailer["Label"].try_cast("string") == sentinel) & F.forall(
            objects, F.isnotnull
        )
        labels = F.filter(
            objects["Label"], lambda label: F.schema_of_variant(label) == "STRING"
        )
        return F.when(is_valid, F.array_remove(labels.cast("array<string>"), ""))

    # Transforming a single-element array parses the JSON once, however often it is referenced.
    return F.coalesce(
        F.flatten(F.transform(F.array(parsed), extract_labels)), F.array()
    )


def entity_engagement(articles: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate times shown, clicks and readers for each named entity mentioned in articles."""
    entities = F.array_union(
        entity_labels("title_entities"), entity_labels("abstract_entities")
    )
    mentions = materialize(
        articles.select("news_id", F.explode(entities).alias("entity"))
    )
    volume = (
        mentions.join(
            items.groupBy("news_id").agg(*shown_and_click_aggregates()),
            "news_id",
            "left",
        )
        .groupBy("entity")
        .agg(F.count("*").alias("articles"), *totals("times_shown", "clicks"))
    )
    reach = (
        lookup(items.filter("clicked"), mentions, ["news_id"], "inner")
        .groupBy("entity")
        .agg(F.count_distinct("user_id").alias("readers"))
    )
    return volume.join(reach, "entity", "left").select(
        *volume.columns,
        F.zeroifnull("readers").alias("readers_clicked"),
        click_through_rate(),
    )
