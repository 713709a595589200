"""Edge-case tests for the shared column expressions."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from sparkmart.functions import dates, labels, text, vectors
from sparkmart.functions.events import event_param
from sparkmart.functions.numbers import round_to_cents
from sparkmart.functions.sketches import distinct_estimate
from sparkmart.news.content import entity_labels
from sparkmart.sources.schemas import INPUT_SCHEMAS
from tests.rows import make_event


@pytest.fixture
def value_of(spark):
    return lambda column: spark.range(1).select(column).first()[0]


def _string_literal(value: str | None):
    return F.lit(value).cast("string")


@pytest.mark.parametrize(
    ("source", "medium", "channel"),
    [
        ("<OTHER>", "organic", "Obfuscated"),
        (None, "(data deleted)", "Obfuscated"),
        ("(Direct)", None, "Direct"),
        ("(direct)", "", "Unassigned"),
        ("youtube", "organic", "Organic Search"),
        ("findly", "PaidSearch", "Paid Search"),
        (None, "paid-social", "Social"),
        ("LinkedIn", "email", "Social"),
        ("letter", "email", "Email"),
        ("letter", "email ", "Unassigned"),
        ("partner", "affiliate", "Affiliates"),
        ("network", "cpm", "Display"),
        ("blog", "referral", "Referral"),
        (None, None, "Unassigned"),
    ],
)
def test_channel_group(value_of, source, medium, channel):
    assert (
        value_of(labels.channel_group(_string_literal(source), _string_literal(medium)))
        == channel
    )
    assert channel in labels.CHANNELS


@pytest.mark.parametrize(
    ("raw", "cleaned", "known"),
    [
        (None, "(not set)", False),
        ("", "(not set)", False),
        ("(data deleted)", "(obfuscated)", False),
        ("<other>", "<other>", True),
        (" ", " ", True),
    ],
)
def test_placeholders(value_of, raw, cleaned, known):
    assert value_of(labels.clean_label(_string_literal(raw))) == cleaned
    assert value_of(labels.is_known(_string_literal(raw))) is known


def test_event_param_returns_first_match_even_if_null(spark):
    params = [
        None,
        {"key": "a", "value": {"string_value": "in the wrong field"}},
        {"key": "a", "value": {"int_value": 2}},
        {"key": "b", "value": {"double_value": 0.5}},
    ]
    row = make_event("u", "2020-11-02T10:00:00", event_params=params)
    events = spark.createDataFrame([row], INPUT_SCHEMAS["shop_events"])
    lookups = [("a", "int"), ("b", "double"), ("c", "string")]
    result = events.select(
        *[event_param(F.col("event_params"), *args) for args in lookups]
    ).first()
    assert tuple(result) == (None, 0.5, None)


@pytest.mark.parametrize(
    ("written", "parsed"),
    [
        ("11/9/2019 12:00:00 AM", datetime(2019, 11, 9)),
        (" 02/29/2020 12:30:59 pm ", datetime(2020, 2, 29, 12, 30, 59)),
        ("2/29/2019 1:05:00 PM", None),
        ("11/9/2019 0:05:00 AM", None),
        ("11/9/0000 1:05:00 PM", None),
        ("11/9/2019 001:05:00 PM", None),
        ("\t11/9/2019 1:05:00 PM", None),
    ],
)
def test_parse_12h_timestamp(value_of, written, parsed):
    assert value_of(dates.parse_12h_timestamp(F.lit(written))) == parsed


def test_weeks_start_on_monday_and_partial_hours_are_truncated(value_of):
    assert value_of(dates.week_start(F.lit(date(2020, 11, 1)))) == date(2020, 10, 26)
    start = F.lit(datetime(2019, 11, 9, 0, 50))
    end = F.lit(datetime(2019, 11, 11, 1, 49))
    assert value_of(dates.whole_hours_between(start, end)) == 48


def test_half_cents_round_away_from_zero(value_of):
    assert value_of(
        F.array(round_to_cents(F.lit(0.125)), round_to_cents(F.lit(-0.125)))
    ) == [0.13, -0.13]


def test_descending_sort_key_reverses_binary_ordering(spark):
    strings = ["", "a", "a\0", "ab", "b", "é", "～", "😀"]
    df = spark.createDataFrame([(value,) for value in strings], "value string")
    sorted_df = df.orderBy(text.descending_sort_key("value"))
    assert [row.value for row in sorted_df.collect()] == strings[::-1]


def test_tokenization_ignores_case_and_punctuation(value_of):
    tokens = value_of(text.words(F.lit('"Straße", STRASSE-2 é!')))
    assert tokens == ["strasse", "strasse", "2", "é"]


@pytest.mark.parametrize(
    "values",
    [[0.0, -0.0], [1.0], [1.0, None], [float("nan"), 1.0], [1.0, float("-inf")], None],
)
def test_invalid_vectors(value_of, values):
    assert not value_of(vectors.is_valid_vector(F.lit(values).cast("array<float>"), 2))


def test_vector_arithmetic(value_of):
    vec_a = F.lit([3.0, 4.0])
    vec_b = F.lit([2.0, 0.0])
    assert value_of(vectors.unit_vector(vec_a)) == [0.6, 0.8]
    assert value_of(vectors.cosine(vec_a, vec_b)) == 0.6
    assert value_of(vectors.cosine(vec_a, F.lit([0.0, 0.0]))) is None
    assert value_of(vectors.squared_distance(vec_a, vec_b)) == 17


def test_distinct_estimate_counts_empty_string_but_not_null(spark):
    df = spark.createDataFrame([("",), ("a",), ("a",), (None,)], "value string")
    assert df.agg(distinct_estimate(F.col("value"))).first()[0] == 2


def test_entity_labels_require_single_valid_json_array_of_objects(spark):
    # Synthetic JSON strings, most of them deliberately malformed.
    labels_by_json = {
        ' [{"Label":"A", "Type":1}, {}, {"Label":7}, {"Label":""}, {"Label":"b "}] ': [
            "A",
            "b ",
        ],
        '[{"Type": "P", "Type": "O", "Label": "A"}]': ["A"],
        '[{"Label":"A"}]]': [],
        '[{"Label":"A"}],1': [],
        '[{"Label":"A"}],[{"Label":"B"}]': [],
        '[{"Label":"A"}],[{"Label":"B"}]]': [],
        '[null,{"Label":"A"}]': [],
        '[{"Label":"A"},"B"]': [],
        '[{"Label":"A"},[]]': [],
        '[{"Label":"A"}': [],
        '{"Label":"A"}': [],
        "[{'Label':'A'}]": [],
        '[{"label":"A"}]': [],
        None: [],
    }
    df = spark.createDataFrame(zip(labels_by_json), "text string")
    assert dict(df.select("text", entity_labels("text")).collect()) == labels_by_json
