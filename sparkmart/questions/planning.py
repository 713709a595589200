"""Parse each question into parts and resolve each part's measure, grain and filters.

Planning uses only column expressions over the questions DataFrame. Question text only selects
from predefined subjects and supplies comparison values, so it cannot access other data or modify
anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.questions.subjects import (
    DIMENSIONS,
    MONEY_PATTERN,
    VALUE_NORMALIZATION_RULES,
    SUBJECTS,
    Subject,
)
from sparkmart.sources.scratch import materialize

PROFILE_STEP = "reader_profiles"
SEARCH_STEP = "article_search"
DECLINED_STEP = "declined"

PART_KEYS = ["question_id", "part_no"]

_NUMBER_WORDS = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty"
).split()
_NUMBER_PATTERN = r"\d{1,9}|" + "|".join(_NUMBER_WORDS)

_WRITE_KEYWORDS = "delete|drop|set|update|insert|remove|truncate|change"
_QUESTION_KEYWORDS = (
    "which|what|who|how|show|find|summari[sz]e|rank|list|tell me|give me"
)
_OUTSIDE_QUOTES = '(?=[^"]*+(?:"[^"]*+"[^"]*+)*+$)'
_NEW_CLAUSE = rf'(?:{_QUESTION_KEYWORDS}|{_WRITE_KEYWORDS})\b|in the \w+ "'
_PART_SEPARATOR = f"(?i)(?:(?<=[?.!;]) |,? and (?={_NEW_CLAUSE})){_OUTSIDE_QUOTES}"
# A quote inside a quoted value, as in "Boot 12" Pro", is replaced with a placeholder during parsing.
_INNER_QUOTE = r'(?<=[^ (])"(?=[^"]*[^ ("]")'
_QUOTE_PLACEHOLDER = "\N{DOUBLE PRIME}"
_BOTH_CLAUSE_PATTERN = r"(?i)\b(show|list|give me) both ([^.?]+?) and "

_SEARCH_PATTERN = r"(?:articles?|stories|story|news) (?:(?:are|is) )?(?:about|on(?! each))|written about"
_READER_ID_PATTERN = r"\b[Uu]\d\w*"
_NEWS_KEYWORDS = r"news|readers?|articles?|u\d+"
_SHOPPER_KEYWORDS = "shoppers?|customers?|purchasers?"
_LOWEST_KEYWORDS = "lowest|fewest|least|worst|smallest|bottom"
_HIGHEST_KEYWORDS = "highest|most|best|largest|biggest|top"
_TIME_DIMENSIONS = ["day", "week", "cohort", "week_number"]
_MONTHS = (
    "january|february|march|april|june|july|august|september|october|november|december"
)

# (patterns, reason) pairs. A question part is declined if it matches all of a rule's patterns.
_DECLINE_RULES = (
    (
        (_NEWS_KEYWORDS, MONEY_PATTERN),
        "The news data holds no money, and readers cannot be matched to shoppers.",
    ),
    (
        ("readers?", _SHOPPER_KEYWORDS),
        "Shoppers and readers are different people and cannot be matched.",
    ),
    (
        ("pay for|paid for|ad spend|costs?|profits?|margins?|roi",),
        "The data holds no costs.",
    ),
    (("in stock|inventory",), "The data holds no stock levels."),
    (("address(?:es)?|phone numbers?",), "The data holds no contact details."),
    (
        ("will|tomorrow|forecast|next (?:week|month|year)",),
        "The data cannot tell the future.",
    ),
    (
        (
            rf"{_MONTHS}|yesterday|today|(?:last|this) (?:week|month|year)|in \d{{4}}|since|between",
        ),
        "Figures cover the whole period; ask for each day or week, or for one day by its date.",
    ),
    (
        (
            r"not|except|excluding|(?:more|less|fewer) than|at (?:least|most)|(?:over|under) \d+",
        ),
        "Only equal values can be filtered; ask for the whole list instead.",
    ),
    (
        ("(?:average|mean|median)(?! order value| revenue per (?:order|session))",),
        "Only totals and rates are given; ask for the whole list instead.",
    ),
)
_UNSUPPORTED_QUESTION_MESSAGE = (
    "No result table has such a figure, or not by what the question asks."
)
_READ_ONLY_MESSAGE = "Questions can only read the data."
_BLANK_QUESTION_MESSAGE = "The question is blank."


def plan_questions(questions: DataFrame) -> DataFrame:
    """Return one row per question part, with the ``step`` that answers it.

    A table step includes its ``subject``, ``measure``, ``grain``, ``filters``, sort ``direction``
    (1 ascending, -1 descending, 0 chronological) and an optional ``limit``. A profile step includes
    ``reader_ids``, and a declined step gives the reason in ``refusal``.
    """
    # Materialize the parsed parts so their many regexes are not inlined into downstream expressions.
    parts = materialize(_parse_question_parts(questions))
    decline_reasons = [
        F.when(
            F.forall(F.array(*map(_mentions, patterns)), lambda is_match: is_match),
            reason,
        )
        for patterns, reason in _DECLINE_RULES
    ]
    decline_reason = F.coalesce(*decline_reasons)

    def build_step(name: str, reason: Column | str | None = None) -> Column:
        return F.struct(
            F.lit(name).alias("step"), F.lit(reason).cast("string").alias("refusal")
        )

    route = (
        F.when(
            ~F.col("words").rlike(r"[\p{L}\p{N}]"),
            build_step(DECLINED_STEP, _BLANK_QUESTION_MESSAGE),
        )
        .when(
            _mentions(f"^(?:please )?(?:{_WRITE_KEYWORDS})"),
            build_step(DECLINED_STEP, _READ_ONLY_MESSAGE),
        )
        .when(_mentions(_SEARCH_PATTERN), build_step(SEARCH_STEP))
        .when(decline_reason.isNotNull(), build_step(DECLINED_STEP, decline_reason))
        .when(F.size("reader_ids") > 0, build_step(PROFILE_STEP))
        .when(F.col("match").isNotNull(), build_step(F.col("match.table")))
        .when(
            _mentions(f"^(?:{_QUESTION_KEYWORDS})"),
            build_step(DECLINED_STEP, _UNSUPPORTED_QUESTION_MESSAGE),
        )
        .otherwise(build_step(SEARCH_STEP))
    )
    matched_parts = parts.withColumn(
        "match", F.coalesce(*map(_match_subject, range(len(SUBJECTS)), SUBJECTS))
    )
    filters = F.transform_keys(
        "values",
        lambda name, _: F.coalesce(
            F.when(name == "quoted", F.col("match.quoted")), name
        ),
    )
    grain = F.array_union(F.array_except("match.apart", F.map_keys(filters)), "groups")
    is_time_grain = F.forall(grain, lambda name: name.isin(_TIME_DIMENSIONS))
    direction = (
        F.when(_mentions(_LOWEST_KEYWORDS) != F.col("match.lowest_first"), 1)
        .when(
            _mentions(f"{_HIGHEST_KEYWORDS}|{_LOWEST_KEYWORDS}|rank") | ~is_time_grain,
            -1,
        )
        .otherwise(0)
    )
    return matched_parts.withColumn("route", route).select(
        *PART_KEYS,
        "part",
        "route.*",
        "reader_ids",
        F.when(
            F.col("route.step") == F.col("match.table"), F.col("match.number")
        ).alias("subject"),
        "match.measure",
        grain.alias("grain"),
        filters.alias("filters"),
        direction.alias("direction"),
        "limit",
    )


def _parse_question_parts(questions: DataFrame) -> DataFrame:
    """Split questions into parts and extract ``words``, filter ``values``, ``groups`` and ``limit``."""
    text = F.trim(F.regexp_replace(F.coalesce("question", F.lit("")), r"(?U)\s+", " "))
    text = F.regexp_replace(text, _INNER_QUOTE, _QUOTE_PLACEHOLDER)
    sentences = F.split(
        F.regexp_replace(text, _BOTH_CLAUSE_PATTERN, "$1 $2. $1 "), _PART_SEPARATOR
    )
    parts = questions.select(
        "question_id", F.posexplode(sentences).alias("index", "part")
    )
    unquoted_text = F.regexp_replace("part", '"[^"]*"', '""')
    parts = parts.withColumn("words", F.lower(unquoted_text))

    def extract_first(source: Column | str, pattern: str) -> Column:
        return F.get(F.regexp_extract_all(source, F.lit(pattern), 1), 0)

    noun_pattern = "|".join(dimension.noun for dimension in DIMENSIONS.values())
    without_named_filters = F.regexp_replace(
        "part", rf'(?i)\b(?:{noun_pattern}) "[^"]*"', ""
    )
    filter_values = {"quoted": extract_first(without_named_filters, '"([^"]*)"')}
    group_by_exprs = []
    group_by_prefix = rf"(?:which|what|each|every|by|per|top|bottom|(?:rank|list)(?: the)?)(?: (?:{_NUMBER_PATTERN}))?"
    for name, (noun, bare_value_pattern) in DIMENSIONS.items():
        value = extract_first("part", rf'(?i)\b(?<!next )(?:{noun}) "([^"]*)"')
        if bare_value_pattern:
            unquoted_value = extract_first("words", rf"\b{bare_value_pattern}\b")
            for variant_pattern, replacement in VALUE_NORMALIZATION_RULES.items():
                unquoted_value = F.regexp_replace(
                    unquoted_value, variant_pattern, replacement
                )
            value = F.coalesce(value, unquoted_value)
        filter_values[name] = value
        group_by_exprs.append(
            F.when(
                _mentions(rf"{group_by_prefix} (?:(?:{noun_pattern}) and )?(?:{noun})"),
                name,
            )
        )

    restored_values = [
        F.translate(value, _QUOTE_PLACEHOLDER, '"') for value in filter_values.values()
    ]
    filter_map = F.map_from_arrays(
        F.lit(list(filter_values)), F.array(*restored_values)
    )
    limit_text = extract_first(
        "words", rf"\b(?:which|what|top|bottom) ({_NUMBER_PATTERN})\b"
    )
    target_noun = extract_first("words", rf"\b(?:which|what) ({noun_pattern})\b")
    is_single_result = _mentions(
        f"{_LOWEST_KEYWORDS}|{_HIGHEST_KEYWORDS}"
    ) & target_noun.rlike("([^s]|status)$")
    limit_from_word = F.nullif(
        F.array_position(F.lit(_NUMBER_WORDS), limit_text), F.lit(0)
    )
    return parts.select(
        "question_id",
        (F.col("index").cast("long") + 1).alias("part_no"),
        F.translate("part", _QUOTE_PLACEHOLDER, '"').alias("part"),
        "words",
        F.array_distinct(
            F.regexp_extract_all(unquoted_text, F.lit(_READER_ID_PATTERN), 0)
        ).alias("reader_ids"),
        F.map_filter(filter_map, lambda _, value: value.isNotNull()).alias("values"),
        F.array_compact(F.array(*group_by_exprs)).alias("groups"),
        F.coalesce(
            limit_text.try_cast("long"), limit_from_word, F.when(is_single_result, 1)
        ).alias("limit"),
    )


def _match_subject(number: int, subject: Subject) -> Column:
    """Return a struct describing how the subject answers a question part, or null if it cannot."""
    measure = F.coalesce(
        *[F.when(_mentions(m.pattern), m.name) for m in subject.measures]
    )
    ascending_measures = [m.name for m in subject.measures if m.lowest_first]
    filter_dimensions = F.map_keys("values")
    # A quoted value with no dimension name needs a default dimension that is not already filtered.
    accepts_quoted = (
        ~F.array_contains(filter_dimensions, subject.quoted)
        if subject.quoted
        else False
    )
    supports_dimensions = F.forall(
        F.array_union(filter_dimensions, "groups"),
        lambda name: name.isin(*subject.dimensions)
        | (name == "quoted") & accepts_quoted,
    )
    subject_match = F.struct(
        F.lit(number).alias("number"),
        F.lit(subject.table).alias("table"),
        measure.alias("measure"),
        measure.isin(ascending_measures).alias("lowest_first"),
        F.lit(subject.quoted or "quoted").alias("quoted"),
        F.lit(list(subject.apart)).cast("array<string>").alias("apart"),
    )
    return F.when(
        _mentions(subject.about) & supports_dimensions & measure.isNotNull(),
        subject_match,
    )


def _mentions(pattern: str) -> Column:
    return F.col("words").rlike(rf"\b(?:{pattern})\b")
