"""Derive metadata (WAT) and plain-text (WET) records from WARC response records.

Each derived record references its source in ``WARC-Refers-To``, keeps its target URI and date, and
copies its digests to ``WARC-Source-Block-Digest`` and ``WARC-Source-Payload-Digest``. The metadata
record also contains all WARC and HTTP headers of the source, and references the text record in
``WARC-Concurrent-To``. Record ids are derived from the source, so task retries are idempotent.
No shuffle is required.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.batches import to_python_list, iter_chunks
from sparkmart.llm.warc_files import (
    format_header,
    compute_warc_digest,
    parse_fields,
    read_warc,
    write_warc,
)
from sparkmart.llm.web_pages import Page, Response, parse_http_response
from sparkmart.sources.files import join_path
from sparkmart.sources.scratch import materialized

_FORMAT_BY_RECORD_TYPE = {"metadata": "wat", "conversion": "wet"}
_SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, "
    "digests_match boolean, header string, block binary"
)
_ARROW_TYPES = (*[pa.string()] * 4, pa.bool_(), pa.string(), pa.binary())


class _DerivedRecord(NamedTuple):
    record_type: str
    record_id: str
    refers_to: str | None
    target_uri: str | None
    digests_match: bool | None
    header: str
    block: bytes


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a ``metadata`` record per response, plus a ``conversion`` record if it has text.

    Text is extracted, without truncation, from successful HTML and plain-text responses. Besides
    ``header`` and ``block``, each row has ``record_type``, ``record_id``, ``refers_to``,
    ``target_uri`` and ``digests_match``: whether the source's SHA-1 digests are valid, or null if
    it declares none.

    Other record types and rows with a null header are skipped. A null block is treated as empty
    and, like any non-HTTP block, produces only a metadata record. Duplicate inputs produce
    duplicate outputs. Empty input returns no rows, and other columns are ignored.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "block"):
            sources = zip(
                to_python_list(chunk["header"]), to_python_list(chunk["block"])
            )
            rows = [
                row
                for header, block in sources
                for row in _derive(header or "", block or b"")
            ]
            if rows:
                columns = list(map(pa.array, zip(*rows), _ARROW_TYPES))
                yield pa.record_batch(columns, list(_DerivedRecord._fields))

    return records.select("header", "block").mapInArrow(derive_batches, _SCHEMA)


def build_derivatives(
    spark: SparkSession, archive_path: str, out_dir: str
) -> dict[str, int]:
    """Write the derivatives of the files at ``archive_path`` to new ``wat`` and ``wet`` directories.

    Returns the record count for each, and the number of read errors under ``damaged``.
    """
    error_observation = Observation()
    records = read_warc(spark, archive_path).observe(
        error_observation, F.count("problem").alias("damaged")
    )
    with materialized(derive_records(records)) as derived:
        counts = dict(error_observation.get)
        for record_type, file_format in _FORMAT_BY_RECORD_TYPE.items():
            output_records = derived.filter(F.col("record_type") == record_type)
            write_warc(
                output_records,
                join_path(out_dir, file_format),
                suffix=f".warc.{file_format}.gz",
            )
            counts[file_format] = output_records.count()
    return counts


def _derive(header: str, block: bytes) -> Iterator[_DerivedRecord]:
    fields = parse_fields(header)
    source_fields = {name.lower(): value.rstrip() for name, value in fields}
    if source_fields.get("warc-type", "").lower() != "response":
        return
    response = parse_http_response(block)
    page = response and response.page()

    actual = {"Block": compute_warc_digest(block)}
    if response:
        actual["Payload"] = compute_warc_digest(response.payload)
    declared = {
        part: source_fields.get(f"warc-{part.lower()}-digest", "")
        for part in ("Block", "Payload")
    }
    comparable = [part for part in actual if len(declared[part]) == len(actual[part])]
    matches = [declared[part].upper() == actual[part].upper() for part in comparable]
    digests_match = all(matches) if matches else None
    refers_to = source_fields.get("warc-record-id")
    target_uri = source_fields.get("warc-target-uri")

    def build_record(
        record_type: str, content_type: str, content: str, concurrent_to: str | None
    ) -> _DerivedRecord:
        name = f"{record_type} {refers_to} {target_uri} {actual['Block']}"
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
        derived_block = content.encode(errors="replace")
        derived_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Refers-To": refers_to,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Target-URI": target_uri,
            "WARC-Date": source_fields.get("warc-date"),
            "WARC-Source-Block-Digest": declared["Block"] or actual["Block"],
            "WARC-Source-Payload-Digest": declared["Payload"] or actual.get("Payload"),
            "Content-Type": content_type,
        }
        derived_header = format_header(derived_fields, derived_block)
        return _DerivedRecord(
            record_type,
            record_id,
            refers_to,
            target_uri,
            digests_match,
            derived_header,
            derived_block,
        )

    text_record = None
    if page and response.status // 100 == 2:
        yield (
            text_record := build_record(
                "conversion", "text/plain; charset=utf-8", page.text, None
            )
        )
    payload_metadata = {
        "Actual-Content-Length": len(block),
        "Block-Digest": actual["Block"],
    }
    if response:
        payload_metadata["HTTP-Response-Metadata"] = _build_wat_metadata(
            response, actual["Payload"], page
        )
    envelope = {
        "Format": "WARC",
        "WARC-Header-Metadata": _group_fields_by_name(fields),
        "Payload-Metadata": payload_metadata,
    }
    metadata_json = json.dumps({"Envelope": envelope})
    yield build_record(
        "metadata",
        "application/json",
        metadata_json,
        text_record and text_record.record_id,
    )


def _build_wat_metadata(response: Response, digest: str, page: Page | None) -> dict:
    """Build the HTTP response metadata using WAT field names."""
    message = {
        "Version": response.version,
        "Status": response.status,
        "Reason": response.reason,
    }
    metadata = {
        "Response-Message": message,
        "Headers": _group_fields_by_name(response.headers),
        "Entity-Length": len(response.payload),
        "Entity-Digest": digest,
    }
    if page:
        head = {"Title": page.title, "Metas": page.metas}
        metadata["HTML-Metadata"] = {"Head": head, "Links": page.links}
    return metadata


def _group_fields_by_name(
    fields: Iterable[tuple[str, str]],
) -> dict[str, str | list[str]]:
    """Map each field name to its value, or to a list of values if the name is repeated."""
    values_by_name = {}
    for name, value in fields:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }
