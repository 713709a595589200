"""Answer a DataFrame of questions in a single batch.

Each result table is computed once, and only if a question needs it. It is aggregated to all
requested grains in one pass, and the measures are joined back to the requesting question parts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from sparkmart.operators.dedupe import top_per_key
from sparkmart.operators.joins import lookup
from sparkmart.operators.reshape import union_all
from sparkmart.operators.sequences import with_row_number
from sparkmart.plans.marts import Marts
from sparkmart.questions.planning import (
    DECLINED_STEP,
    PART_KEYS,
    PROFILE_STEP,
    SEARCH_STEP,
    plan_questions,
)
from sparkmart.questions.subjects import SUBJECTS, Subject
from sparkmart.session import map_concurrently
from sparkmart.sources.scratch import materialize

NO_ROWS_MESSAGE = "No rows match."
SEARCH_UNAVAILABLE_MESSAGE = (
    "Article search is not set up for this question: it has no usable embedding, "
    "or no article has one."
)

_ANSWER_LINE_SCHEMA = (
    "question_id bigint, part_no bigint, line_no bigint, total_rows bigint, label string, "
    "value double, answer string"
)
_CAVEATS = {
    SEARCH_STEP: "These are the nearest articles by meaning, however far the nearest are.",
    PROFILE_STEP: "A profile covers only the news log and the history before it.",
}
# Join keys that match a question part to the aggregates it requests from its subject.
_SELECTION_KEYS = ["grain", "filtered", "wanted"]
_REQUEST_KEYS = [*_SELECTION_KEYS, "measure"]


def answer_questions(questions: DataFrame, marts: Marts) -> DataFrame:
    """Return one row per answer line for each part of each question.

    ``questions`` has the columns ``question_id``, ``question`` and ``embedding``. Each output row
    contains its ``part``, the ``step`` that answered it, the ``answer`` text and a ``caveat``.
    Numeric results also populate ``label``, ``measure`` and ``value``.

    Results are truncated only for top-N questions, with ties broken by ascending label;
    ``total_rows`` is the row count before truncation. A part that is declined or has no results
    gets a single row explaining why, with ``total_rows`` set to 0.
    """
    filters = F.array_sort(F.map_entries("filters"))
    filter_columns = {"filtered": filters["key"], "typed": filters["value"]}
    parts = materialize(plan_questions(questions).withColumns(filter_columns))
    # Safe to collect: bounded by the subjects and their dimensions, not by the number of questions.
    query_specs = (
        parts.groupBy("step", "subject", "grain", "filtered").max("limit").collect()
    )
    steps = {spec.step for spec in query_specs} - {DECLINED_STEP}

    search_parts = parts.filter(F.col("step") == SEARCH_STEP).select(*PART_KEYS)
    search_questions = questions.join(search_parts, "question_id", "left_semi")
    profile_requests = parts.filter(F.col("step") == PROFILE_STEP).select(
        F.struct(*PART_KEYS).alias("request_id"),
        F.explode("reader_ids").alias("reader_id"),
    )
    tables = marts.with_inputs(
        search_requests=search_questions.withColumnRenamed("question_id", "request_id"),
        profile_requests=profile_requests,
    ).get(sorted(steps))

    answer_dfs = [marts.spark.createDataFrame([], _ANSWER_LINE_SCHEMA).limit(0)]
    if SEARCH_STEP in steps:
        answer_dfs.append(_search_lines(tables[SEARCH_STEP], search_parts))
    if PROFILE_STEP in steps:
        answer_dfs.append(_profile_lines(tables[PROFILE_STEP]))
    if measure_specs := [spec for spec in query_specs if spec.subject is not None]:
        answer_dfs.append(_measure_lines(parts, measure_specs, tables))

    subject_caveats = F.lit([subject.caveat for subject in SUBJECTS])
    step_caveats = [
        F.when(F.col("step") == step, caveat) for step, caveat in _CAVEATS.items()
    ]
    measure = F.when(F.col("step") == SEARCH_STEP, "distance").otherwise(
        F.col("measure")
    )
    fallback_message = F.when(
        F.col("step") == SEARCH_STEP, SEARCH_UNAVAILABLE_MESSAGE
    ).otherwise(NO_ROWS_MESSAGE)
    answer_lines = materialize(union_all(answer_dfs, fill_missing=True))
    unanswered_parts = parts.join(answer_lines, PART_KEYS, "left_anti")
    return (
        lookup(answer_lines, parts, PART_KEYS)
        .unionByName(unanswered_parts, allowMissingColumns=True)
        .select(
            *PART_KEYS,
            "part",
            "step",
            F.coalesce("line_no", F.lit(1)).alias("line_no"),
            F.zeroifnull("total_rows").alias("total_rows"),
            "label",
            F.when(F.isnotnull("value"), measure).alias("measure"),
            "value",
            F.coalesce("answer", "refusal", fallback_message).alias("answer"),
            F.coalesce(F.get(subject_caveats, "subject"), *step_caveats).alias(
                "caveat"
            ),
        )
    )


def _measure_lines(
    parts: DataFrame, query_specs: Sequence[Row], tables: dict[str, DataFrame]
) -> DataFrame:
    specs_by_subject = defaultdict(list)
    for spec in query_specs:
        specs_by_subject[spec.subject].append(spec)
    requests = parts.withColumn("wanted", F.transform("typed", _normalize_text)).select(
        *PART_KEYS, "subject", *_REQUEST_KEYS, "typed", "direction", "limit"
    )

    def compute_requested_measures(subject_index: int) -> DataFrame:
        subject = SUBJECTS[subject_index]
        subject_requests = requests.filter(F.col("subject") == subject_index)
        aggregates = _aggregate(
            tables[subject.table],
            subject,
            specs_by_subject[subject_index],
            subject_requests,
        )
        return materialize(lookup(aggregates, subject_requests, _REQUEST_KEYS, "inner"))

    matches = union_all(
        map_concurrently(
            parts.sparkSession, compute_requested_measures, specs_by_subject
        )
    )
    # Filters are case-insensitive. If several stored variants match, prefer the exact match.
    variant_counts = matches.groupBy(*PART_KEYS, "typed", "stored").agg(
        F.count("*").alias("total_rows")
    )
    match_priority = F.struct(F.col("typed") == F.col("stored"), "total_rows", "stored")
    best_variants = variant_counts.groupBy(*PART_KEYS).agg(
        F.max(match_priority).alias("best")
    )
    best_variants = best_variants.select(*PART_KEYS, "best.stored", "best.total_rows")
    results = lookup(
        matches, best_variants, [*PART_KEYS, "stored"], "inner"
    ).withColumn("rank_by", F.col("value") * F.col("direction") + 0.0)
    results = materialize(results)
    sort_keys = ["rank_by", "natural_order", "label"]

    max_limit = max(spec["max(limit)"] or 0 for spec in query_specs)
    top_results = top_per_key(
        results.filter(F.isnotnull("limit")), PART_KEYS, sort_keys, max_limit, "line_no"
    )
    unlimited_results = with_row_number(
        results.filter(F.isnull("limit")), PART_KEYS, sort_keys, "line_no"
    )
    filter_labels = F.zip_with(
        "filtered", "stored", lambda name, value: F.concat_ws(" ", name, value)
    )
    filter_suffix = F.when(
        F.size("filtered") > 0,
        F.format_string("(%s)", F.array_join(filter_labels, ", ")),
    )
    answer = F.concat_ws(
        " ", F.concat("label", F.lit(":")), _format_measure(), filter_suffix
    )
    return (
        top_results.filter("line_no <= limit")
        .unionByName(unlimited_results)
        .select(
            *PART_KEYS,
            "line_no",
            "total_rows",
            "label",
            "value",
            answer.alias("answer"),
        )
    )


def _aggregate(
    df: DataFrame, subject: Subject, query_specs: Sequence[Row], requests: DataFrame
) -> DataFrame:
    """Compute all of a subject's measures at each grain, for the filter values in ``requests``."""

    def build_name_array(dimensions: Sequence[str]) -> Column:
        return F.lit(list(dimensions)).cast("array<string>")

    def build_value_array(dimensions: Sequence[str], normalize: bool = False) -> Column:
        columns = [
            F.expr(subject.dimensions[name]).cast("string") for name in dimensions
        ]
        return F.array(*(map(_normalize_text, columns) if normalize else columns)).cast(
            "array<string>"
        )

    grouping_keys = [
        F.struct(
            build_name_array(spec.grain).alias("grain"),
            build_name_array(spec.filtered).alias("filtered"),
            build_value_array(spec.grain).alias("members"),
            build_value_array(spec.filtered).alias("stored"),
            build_value_array(spec.filtered, normalize=True).alias("wanted"),
        )
        for spec in query_specs
    ]
    agg_exprs = [
        F.expr(f"double({measure.aggregate}) AS {measure.name}")
        for measure in subject.measures
    ]
    exploded_df = df.filter(subject.condition).withColumn(
        "cell", F.explode(F.array(*grouping_keys))
    )
    if any(spec.filtered for spec in query_specs):
        join_columns = {name: F.col("cell")[name] for name in _SELECTION_KEYS}
        exploded_df = lookup(
            exploded_df.withColumns(join_columns),
            requests,
            _SELECTION_KEYS,
            "left_semi",
        )
    aggregates = (
        exploded_df.groupBy("cell")
        .agg(*agg_exprs)
        .unpivot("cell", None, "measure", "value")
        .filter(F.isnotnull("value"))
        .select("cell.*", "measure", "value")
    )
    return aggregates.withColumns(
        {
            "label": F.when(
                F.size("members") > 0, F.array_join("members", " / ", "(unknown)")
            ),
            "natural_order": F.transform("members", _natural_sort_key),
        }
    )


def _natural_sort_key(member: Column) -> Column:
    """Build a key that sorts integers (e.g. cohort weeks) numerically and other values as text."""
    # A failed cast throws a costly exception inside Spark, so skip values that cannot be numeric.
    numeric_value = F.when(member.rlike(r"^\W*\d+\W*$"), member.try_cast("long"))
    return F.struct(numeric_value.alias("number"), member.alias("text"))


def _normalize_text(value: Column) -> Column:
    return F.lower(F.regexp_replace(value, r"(?U)\s+", " "))


def _format_measure() -> Column:
    measure, value = F.col("measure"), F.col("value")
    is_percentage = measure.rlike("_rate$|share(?!d)|probability")
    formatted_value = (
        F.when(
            measure.endswith("_usd"), F.concat(F.lit("$"), F.format_number(value, 2))
        )
        .when(is_percentage, F.format_string("%.1f%%", value * 100))
        .otherwise(F.expr("format_number(value, '#,##0.###')"))
    )
    display_name = F.translate(F.regexp_replace(measure, "_usd$", ""), "_", " ")
    return F.concat_ws(" ", display_name, formatted_value)


def _profile_lines(profiles: DataFrame) -> DataFrame:
    sort_keys = ["reader_id", "section", "row_no"]
    details = F.to_json(F.struct(*profiles.drop("request_id", *sort_keys).columns))
    section = F.col("section")
    answer = (
        F.when(
            section == "invalid_id",
            "is not a reader id, which is 'U' and up to 12 digits",
        )
        .when(section == "unknown_reader", "is not in the news log")
        .otherwise(F.concat_ws(": ", section, details))
    )
    request_window = Window.partitionBy("request_id")
    return profiles.select(
        "request_id.*",
        F.row_number().over(request_window.orderBy(*sort_keys)).alias("line_no"),
        F.count("*").over(request_window).alias("total_rows"),
        F.col("reader_id").alias("label"),
        F.concat_ws(" ", "reader_id", answer).alias("answer"),
    )


def _search_lines(hits: DataFrame, parts: DataFrame) -> DataFrame:
    answer = F.format_string(
        "'%s' (%s, distance %.3f) was shown %d times and clicked %d times",
        *["title", "news_id", "distance", "times_shown", "clicks"],
    )
    answer_lines = hits.select(
        F.col("request_id").alias("question_id"),
        F.col("result_rank").alias("line_no"),
        F.count("*").over(Window.partitionBy("request_id")).alias("total_rows"),
        F.col("news_id").alias("label"),
        F.col("distance").alias("value"),
        answer.alias("answer"),
    )
    return answer_lines.join(parts, "question_id")
