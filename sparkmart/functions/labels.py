"""Placeholder normalization and marketing channel grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders the event log uses for missing or obfuscated values.
NOT_SET = "(not set)"
OBFUSCATED_VALUES = ("<Other>", "(data deleted)")
PLACEHOLDERS = ("", NOT_SET, *OBFUSCATED_VALUES)

# Lower-case sources and mediums used by the channel grouping rules.
DIRECT_SOURCE = "(direct)"
NO_MEDIUM = "(none)"
PAID_SEARCH_MEDIUMS = ("cpc", "ppc", "paidsearch")
SOCIAL_SOURCES = ("facebook", "instagram", "twitter", "t.co", "linkedin", "youtube")
DISPLAY_MEDIUMS = ("display", "cpm", "banner")

# All values ``channel_group`` can return; this bounds the cardinality of any grouping by channel.
CHANNELS = (
    "Obfuscated",
    "Direct",
    "Organic Search",
    "Paid Search",
    "Social",
    "Email",
    "Affiliates",
    "Display",
    "Referral",
    "Unassigned",
)


def is_known(value: Column) -> Column:
    """Return whether the value is neither null nor a placeholder. The result is never null."""
    return value.isNotNull() & ~value.isin(*PLACEHOLDERS)


def is_obfuscated(value: Column) -> Column:
    """Return whether the value was obfuscated in the event log."""
    return value.isin(*OBFUSCATED_VALUES)


def clean_label(value: Column) -> Column:
    """Normalize obfuscated values to '(obfuscated)' and null or empty values to '(not set)'."""
    return (
        F.when(is_obfuscated(value), "(obfuscated)")
        .when(value != "", value)
        .otherwise(NOT_SET)
    )


def channel_group(source: Column, medium: Column) -> Column:
    """Map a source and medium to a channel using the first matching rule (case-insensitive)."""
    source, medium = F.lower(source), F.lower(medium)
    obfuscated_values = [value.lower() for value in OBFUSCATED_VALUES]
    is_medium_missing = medium.isNull() | medium.isin(NO_MEDIUM, NOT_SET)
    return (
        F.when(
            source.isin(obfuscated_values) | medium.isin(obfuscated_values),
            "Obfuscated",
        )
        .when((source == DIRECT_SOURCE) & is_medium_missing, "Direct")
        .when(medium == "organic", "Organic Search")
        .when(medium.isin(*PAID_SEARCH_MEDIUMS), "Paid Search")
        .when(medium.contains("social") | source.isin(*SOCIAL_SOURCES), "Social")
        .when(medium == "email", "Email")
        .when(medium == "affiliate", "Affiliates")
        .when(medium.isin(*DISPLAY_MEDIUMS), "Display")
        .when(medium == "referral", "Referral")
        .otherwise("Unassigned")
    )
