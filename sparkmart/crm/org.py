"""Upsert outgoing records into the tables of a CRM organisation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.crm import objects
from sparkmart.crm.integrity import validate_schema, find_overlong_fields
from sparkmart.crm.objects import OBJECTS, CrmObject
from sparkmart.operators.dedupe import first_per_key
from sparkmart.operators.joins import merge_lookup
from sparkmart.operators.reshape import union_all
from sparkmart.session import map_concurrently
from sparkmart.sources.change_table import VERSION_COLUMN, ChangeTable
from sparkmart.sources.files import join_path
from sparkmart.sources.tables import read_table


class _TargetTable(NamedTuple):
    """An object's target table and its target-to-source column mapping."""

    table: str
    values: Mapping[str, str]
    insert_only: bool = False


def _identity_mapping(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


_ACCOUNTS_TABLE = "org_accounts"
_PEOPLE_TABLE = "org_people"
_PERSON_COLUMNS = ("last_name", "last_seen_date", "sessions")
_CUSTOMER_COLUMNS = ("lifetime_revenue", "rfm_segment", "next_best_category")
_ORDER_COLUMNS = (
    "contact_key",
    "campaign_key",
    "stage_name",
    "close_date",
    "amount",
    "item_quantity",
)

_TARGET_TABLES = {
    objects.ACCOUNT: _TargetTable(
        _ACCOUNTS_TABLE, _identity_mapping("name", "type", "industry")
    ),
    objects.CAMPAIGN: _TargetTable("org_campaigns", {"campaign_name": "name"}),
    objects.CONTACT: _TargetTable(
        _PEOPLE_TABLE, _identity_mapping(*_PERSON_COLUMNS, *_CUSTOMER_COLUMNS)
    ),
    objects.LEAD: _TargetTable(_PEOPLE_TABLE, _identity_mapping(*_PERSON_COLUMNS)),
    objects.OPPORTUNITY: _TargetTable(
        "org_opportunities", _identity_mapping(*_ORDER_COLUMNS)
    ),
    objects.CAMPAIGN_MEMBER: _TargetTable(
        "org_members", _identity_mapping("status"), insert_only=True
    ),
}

_COUNT_COLUMNS = ("sent", "inserted", "updated", "skipped", "failed")


class CrmOrg:
    """Writable copies of the CRM's tables, stored in a directory.

    A load matches keys case-insensitively, never deletes, never overwrites a value with null, and
    preserves CRM-managed data: record ids, existing key casing and record owners.
    Each object is committed atomically, so an interrupted load is safe to rerun.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._folder = base_dir
        self._tables = {
            target.table: ChangeTable(
                spark,
                join_path(base_dir, target.table),
                ["record_id", *_discriminator_columns(obj), *obj.keys],
            )
            for obj, target in _TARGET_TABLES.items()
        }
        self._first_version_sent: dict[str, int] = {}

    def copy_extracts(
        self, data_dir: str, crm_objects: Iterable[CrmObject] = OBJECTS
    ) -> None:
        """Initialize the objects' tables from the extracts in ``data_dir``, unless they exist."""

        def initialize_table(name: str) -> None:
            if name == _ACCOUNTS_TABLE:
                schema = f"record_id bigint, {objects.ACCOUNT.fields}"
                extract = self._spark.createDataFrame([], schema).limit(0)
            else:
                extract = read_table(self._spark, data_dir, name)
            self._tables[name].commit(extract.withColumn("action", F.lit("kept")), 0)

        map_concurrently(
            self._spark,
            initialize_table,
            {_TARGET_TABLES[obj].table for obj in crm_objects},
        )

    def read(self, crm_object: CrmObject) -> DataFrame:
        """Read an object's target table, with the ``action`` this load applied to each row."""
        name = _TARGET_TABLES[crm_object].table
        table = self._tables[name]
        was_sent = F.col(VERSION_COLUMN) >= self._first_version_sent.get(
            name, table.next_version()
        )
        action = F.when(was_sent, F.col("action")).otherwise("kept")
        return (
            table.read(with_version=True)
            .withColumn("action", action)
            .drop(VERSION_COLUMN)
        )

    def rejected(self, crm_object: CrmObject) -> DataFrame:
        """Read the records rejected by an object's last load, with the rejection ``reason``."""
        reader = self._spark.read.schema(f"{crm_object.fields}, reason string")
        return reader.parquet(self._rejected_path(crm_object))

    def send(self, crm_object: CrmObject, records: DataFrame) -> DataFrame:
        """Upsert an object's records and return a single row of outcome counts.

        Records that exceed a length limit are quarantined. When keys differ only in case, the
        first record in byte order is applied and the others are skipped.
        """
        validate_schema(crm_object, records)
        target = _TARGET_TABLES[crm_object]
        table = self._tables[target.table]
        version = table.next_version()
        self._first_version_sent.setdefault(target.table, version)

        overlong_fields = find_overlong_fields(records)
        is_invalid = F.size(overlong_fields) > 0
        reason = F.concat(F.lit("too_long: "), F.array_join(overlong_fields, ", "))
        rejected_records = records.filter(is_invalid).withColumn("reason", reason)
        rejected_records.write.mode("overwrite").parquet(
            self._rejected_path(crm_object)
        )
        table.commit(
            _compute_upserts(crm_object, table.read(), records.filter(~is_invalid)),
            version,
        )
        flagged_records = records.withColumn("fails", is_invalid)
        return _count_outcomes(crm_object, flagged_records, table.changes(version))

    def load(self, records: Mapping[CrmObject, DataFrame]) -> DataFrame:
        """Load all objects, parents first, and return one row of outcome counts per object.

        An object with rejected records still loads its valid ones. Subsequent objects are then
        skipped, because they may reference the rejected records.
        """
        zero_counts = self._spark.range(1).select(
            *[F.lit(0).alias(name) for name in _COUNT_COLUMNS]
        )
        report, should_load = [], True
        for crm_object in OBJECTS:
            counts = (
                self.send(crm_object, records[crm_object])
                if should_load
                else zero_counts
            )
            report.append(
                counts.select(
                    F.lit(crm_object.name).alias("object_name"),
                    F.lit(crm_object.load_order).cast("long").alias("load_order"),
                    F.lit(should_load).alias("attempted"),
                    *_COUNT_COLUMNS,
                )
            )
            should_load = should_load and self.rejected(crm_object).isEmpty()
        return union_all(report)

    def _rejected_path(self, crm_object: CrmObject) -> str:
        return join_path(self._folder, "rejected", crm_object.name)


def _discriminator_columns(crm_object: CrmObject) -> dict[str, Column]:
    """Return the discriminator columns that identify an object's rows in a shared table."""
    is_person = _TARGET_TABLES[crm_object].table == _PEOPLE_TABLE
    return {"object_name": F.lit(crm_object.name)} if is_person else {}


def _compute_upserts(
    crm_object: CrmObject, existing: DataFrame, records: DataFrame
) -> DataFrame:
    """Return existing rows matched by ``records``, with updates applied, plus rows to insert."""
    target = _TARGET_TABLES[crm_object]
    discriminator = _discriminator_columns(crm_object)
    join_keys = ["match_key", *discriminator]
    values = F.struct(*[F.col(src).alias(dst) for dst, src in target.values.items()])
    keyed_records = records.select(
        *crm_object.keys,
        crm_object.match_key().alias("match_key"),
        values.alias("sent"),
    )
    source = first_per_key(keyed_records, ["match_key"], crm_object.keys).withColumns(
        discriminator
    )
    target_columns = existing.columns
    existing = existing.withColumn("match_key", crm_object.match_key())

    if target.insert_only:
        updates = {"action": F.lit("already_member")}
    else:
        updates = {name: F.coalesce(f"sent.{name}", name) for name in target.values}
        updates["action"] = F.lit("updated")
    matched = merge_lookup(
        existing, source.select(*join_keys, "sent"), join_keys, "inner"
    ).withColumns(updates)
    inserts = merge_lookup(
        source, existing.select(*join_keys).distinct(), join_keys, "left_anti"
    ).select(
        *discriminator, *crm_object.keys, "sent.*", F.lit("inserted").alias("action")
    )
    return matched.select(target_columns).unionByName(inserts, allowMissingColumns=True)


def _count_outcomes(
    crm_object: CrmObject, records: DataFrame, changes: DataFrame
) -> DataFrame:
    # A source record updates every target row with its key, so deduplicate to count it once.
    applied_actions = (
        changes.select(crm_object.match_key(), "action").distinct().select("action")
    )
    action = F.col("action")
    return (
        records.select("fails")
        .unionByName(applied_actions, allowMissingColumns=True)
        .agg(
            F.count("fails").alias("sent"),
            F.count_if(action == "inserted").alias("inserted"),
            F.count_if(action == "updated").alias("updated"),
            F.count_if("fails").alias("failed"),
        )
        .withColumn("skipped", F.expr("sent - inserted - updated - failed"))
        .select(*_COUNT_COLUMNS)
    )
