"""Export CRM records as JSON Lines for a bulk loader."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.crm.integrity import validate_schema
from sparkmart.crm.objects import OBJECTS, PARENTS, CrmObject
from sparkmart.operators.reshape import union_all
from sparkmart.session import map_concurrently
from sparkmart.sources.files import join_path

# Maximum number of records the CRM accepts in one bulk request.
RECORDS_PER_FILE = 5_000


def get_object_dir(out_dir: str, crm_object: CrmObject) -> str:
    """Return an object's export directory, e.g. '3_Contact'. Sorting by name puts parents first."""
    return join_path(out_dir, f"{crm_object.load_order}_{crm_object.name}")


def to_json_record(crm_object: CrmObject) -> Column:
    """Serialize a record to JSON, omitting nulls so that a load never clears an existing value.

    Parents are referenced by external key in a nested object, so no internal CRM ids are needed.
    """

    def to_json_field(column: str) -> Column:
        if column not in crm_object.parent_columns:
            return F.col(column)
        parent = PARENTS[column]
        parent_ref = F.struct(F.col(column).alias(parent.keys[0]))
        return F.when(F.isnotnull(column), parent_ref).alias(parent.name)

    options = {"ignoreNullFields": "true", "dateFormat": "yyyy-MM-dd"}
    return F.to_json(F.struct(*map(to_json_field, crm_object.schema.names)), options)


def export_records(
    spark: SparkSession,
    records: Mapping[CrmObject, DataFrame],
    out_dir: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write one JSON Lines directory per object, overwriting any previous export."""

    def write_object(crm_object: CrmObject) -> None:
        lines = records[crm_object].select(to_json_record(crm_object))
        writer = lines.write.mode("overwrite").option(
            "maxRecordsPerFile", records_per_file
        )
        writer.text(get_object_dir(out_dir, crm_object))

    for crm_object in OBJECTS:
        validate_schema(crm_object, records[crm_object])
    map_concurrently(spark, write_object, OBJECTS)


def read_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all exported records with their object name, load order, key and field names."""

    def read_object(crm_object: CrmObject) -> DataFrame:
        lines = spark.read.schema("record string").text(
            get_object_dir(out_dir, crm_object)
        )
        keys = [
            F.get_json_object("record", _json_path(crm_object, key))
            for key in crm_object.keys
        ]
        return lines.select(
            F.lit(crm_object.name).alias("object_name"),
            F.lit(crm_object.load_order).cast("long").alias("load_order"),
            F.concat_ws("|", *keys).alias("record_key"),
            "record",
            F.array_join(F.sort_array(F.json_object_keys("record")), ",").alias(
                "field_names"
            ),
        )

    return union_all(map(read_object, OBJECTS))


def _json_path(crm_object: CrmObject, column: str) -> str:
    if column in crm_object.parent_columns:
        return f"$.{PARENTS[column].name}.{PARENTS[column].keys[0]}"
    return f"$.{column}"
