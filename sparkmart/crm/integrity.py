"""Pre-load checks for CRM records: schema, key uniqueness, length and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.crm.objects import (
    ACCOUNT,
    CAMPAIGN,
    MAX_LENGTHS,
    OBJECTS,
    PARENTS,
    CrmObject,
)
from sparkmart.functions.numbers import total, totals
from sparkmart.operators.joins import lookup, merge_lookup
from sparkmart.operators.reshape import union_all

CHECKS = ("repeated_key", "too_long", "broken_reference")


class FieldMismatchError(ValueError):
    """Raised when outgoing records do not match their object's declared schema."""


def validate_schema(crm_object: CrmObject, records: DataFrame) -> None:
    """Raise unless ``records`` has exactly the object's declared column names and types."""
    expected = {
        (field.name, field.dataType.simpleString()) for field in crm_object.schema
    }
    actual = set(records.dtypes)
    if actual != expected:
        raise FieldMismatchError(
            f"{crm_object.name} records have the undeclared fields {sorted(actual - expected)} "
            f"and lack {sorted(expected - actual)}"
        )


def find_overlong_fields(records: DataFrame) -> Column:
    """Return an array of the field names whose values exceed the CRM's length limits."""
    limited_columns = [name for name in records.columns if name in MAX_LENGTHS]
    names = F.array(
        *[F.when(F.length(name) > MAX_LENGTHS[name], name) for name in limited_columns]
    )
    return F.array_compact(names.cast("array<string>"))


def build_integrity_report(records: Mapping[CrmObject, DataFrame]) -> DataFrame:
    """Count checked and failing records per object and check.

    'repeated_key' flags case-insensitive duplicate keys, 'too_long' flags values over the CRM's
    length limits, and 'broken_reference' flags records whose parent is not in the outgoing records.
    """
    for crm_object in OBJECTS:
        validate_schema(crm_object, records[crm_object])
    counts = [_count_failures(obj, records) for obj in OBJECTS if obj is not ACCOUNT]
    return (
        union_all(counts)
        .unpivot(
            ["object_name", "checked_rows"], list(CHECKS), "check_name", "failing_rows"
        )
        .select("object_name", "check_name", "checked_rows", "failing_rows")
    )


def _count_failures(
    crm_object: CrmObject, records: Mapping[CrmObject, DataFrame]
) -> DataFrame:
    df = records[crm_object]
    is_too_long = F.size(find_overlong_fields(df)) > 0
    has_broken_reference = F.lit(False)
    if len(crm_object.person_columns) > 1:
        has_broken_reference = (
            F.size(F.array_compact(F.array(*crm_object.person_columns))) != 1
        )
    for column in crm_object.parent_columns:
        parent = PARENTS[column]
        parent_keys = (
            records[parent].select(F.lower(parent.keys[0]).alias("_parent")).distinct()
        )
        if parent is ACCOUNT:
            # Avoid a skewed join: all records share the house account and would hit one partition.
            account_keys = parent_keys.agg(F.collect_list("_parent")).scalar()
            parent_exists = F.when(
                F.array_contains(account_keys, F.lower(column)), True
            )
            df = df.withColumn(f"has_{column}", parent_exists)
        else:
            parent_lookup = parent_keys.withColumn(f"has_{column}", F.lit(True))
            join_fn = lookup if parent is CAMPAIGN else merge_lookup
            df = join_fn(
                df.withColumn("_parent", F.lower(column)), parent_lookup, ["_parent"]
            )
        has_broken_reference |= F.isnotnull(column) & F.isnull(f"has_{column}")
    counts_by_key = df.groupBy(crm_object.match_key()).agg(
        F.count("*").alias("checked_rows"),
        F.count_if(is_too_long).alias("too_long"),
        F.count_if(has_broken_reference).alias("broken_reference"),
    )
    duplicate_row_count = F.when(F.col("checked_rows") > 1, F.col("checked_rows"))
    return counts_by_key.agg(
        F.lit(crm_object.name).alias("object_name"),
        total(duplicate_row_count).alias("repeated_key"),
        *totals("checked_rows", "too_long", "broken_reference"),
    )
