"""Read and write web archives in the WARC format (ISO 28500).

A record is represented by two DataFrame columns: ``header``, the raw version line and fields, and
``block``, the binary content. Use ``header_field`` to extract a field from the header.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.batches import TARGET_CHUNK_BYTES, to_python_list, iter_chunks
from sparkmart.session import map_concurrently
from sparkmart.sources.files import join_path, list_directory, rename

RECORDS_PER_FILE = 20_000

_SECTION_TERMINATOR = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"^([^\s:]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_FOLDED_LINE_PATTERN = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,9})\s*$", re.IGNORECASE | re.MULTILINE
)
_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})
_GZIP_WBITS = 31
_DIGEST_PATTERN = re.compile(
    r"^(?i:warc-block-digest):[ \t]*(sha1:[A-Z2-7]{32})\s*$", re.MULTILINE
)
_MEMBER_START_PATTERN = re.compile(rb"\x1f\x8b\x08")
_MEMBER_OR_RECORD_START_PATTERN = re.compile(
    _MEMBER_START_PATTERN.pattern + rb"|^WARC/", re.MULTILINE
)
_PADDING_PATTERN = re.compile(rb"\x00*")
_UNEXPECTED_BYTES_ERROR = "bytes outside any record"
# Input bytes per zlib call. An error discards the call's output, so recovery uses small chunks.
_READ_CHUNK_BYTES = 8192
_RECOVERY_CHUNK_BYTES = 64


def header_field(name: str, header: Column | str = "header") -> Column:
    """Extract a header field's value by case-insensitive name, or null if the field is missing."""
    values = F.regexp_extract_all(
        header, F.lit(rf"(?imd)^\Q{name}\E:[ \t]*([^\r\n]*)"), 1
    )
    return F.get(values, 0)


def parse_fields(header: str) -> list[tuple[str, str]]:
    """Parse a WARC or HTTP header into ordered (name, value) pairs, joining folded lines."""
    is_folded = "\n " in header or "\n\t" in header
    return _FIELD_PATTERN.findall(
        _FOLDED_LINE_PATTERN.sub(" ", header) if is_folded else header
    )


def format_header(fields: Mapping[str, str | None], block: bytes) -> str:
    """Build a record header from the non-null ``fields``, then the block's digest and length."""
    lines = ["WARC/1.1"]
    for name, value in fields.items():
        if value is not None:
            has_line_break = "\r" in value or "\n" in value
            lines.append(
                f"{name}: {value.translate(_LINE_BREAK_ESCAPES) if has_line_break else value}"
            )
    lines += (
        f"WARC-Block-Digest: {compute_warc_digest(block)}",
        f"Content-Length: {len(block)}",
    )
    return "\r\n".join(lines)


def compute_warc_digest(content: bytes) -> str:
    """Compute the Base32-encoded SHA-1 digest that web archives use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.warc*`` files at ``path`` into ``file``, ``header`` and ``block`` columns.

    Files may be uncompressed or gzipped. A task loads one raw file into memory (2 GB at most) and
    decodes it record by record. Corrupt data never fails the job and is never silently skipped: it
    produces a row with a ``problem`` and no header or block, and reading resumes at the next
    record, if any. After a corrupt gzip member, reading resumes at the next member, because data
    past the corruption within a member cannot be decompressed.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for records in _batch_records(_records(content.as_buffer())):
                    headers, blocks, errors = zip(*records)
                    yield pa.record_batch(
                        {
                            "file": pa.repeat(file_path, len(records)),
                            "header": pa.array(headers, pa.string()),
                            "block": pa.array(blocks, pa.binary()),
                            "problem": pa.array(errors, pa.string()),
                        }
                    )

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc*")
        .load(str(path))
    )
    schema = "file string, header string, block binary, problem string"
    return files_df.select("path", "content").mapInArrow(parse_files, schema)


def write_warc(
    records_df: DataFrame,
    output_dir: str,
    *,
    suffix: str = ".warc.gz",
    records_per_file: int = RECORDS_PER_FILE,
    level: int = 1,
) -> None:
    """Write records to a new directory, one gzip member per record so that readers can seek.

    Rows with a null header are skipped, and a null block is written as empty. Output goes through
    Spark's text sink, so failed or retried tasks leave no partial or duplicate files.
    """

    def compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "record"):
            members = [
                _compress_unterminated_member(record, level)
                for record in to_python_list(chunk["record"])
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    terminator = F.lit(_SECTION_TERMINATOR)
    block = F.coalesce("block", F.lit(b""))
    record_col = F.concat(
        F.col("header").cast("binary"), terminator, block, terminator
    ).alias("record")
    serialized_df = records_df.filter("header IS NOT NULL").select(record_col)
    members_df = serialized_df.mapInArrow(compress_records, "member binary")
    writer = members_df.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        str(output_dir), "none", lineSep="\x00"
    )

    spark = records_df.sparkSession
    part_paths = [
        join_path(output_dir, name)
        for name in list_directory(spark, output_dir)
        if name.endswith(".txt")
    ]
    map_concurrently(
        spark,
        lambda path: rename(spark, path, path[: -len(".txt")] + suffix),
        part_paths,
    )


def _compress_unterminated_member(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the final zero byte, which the text sink adds as a line separator."""
    member = zlib.compress(record, level, _GZIP_WBITS)
    # The final byte is the most significant byte of the uncompressed size. It is nonzero for
    # records of 16 MB or more, so append an empty member in that case.
    return (member + zlib.compress(b"", level, _GZIP_WBITS) if member[-1] else member)[
        :-1
    ]


def _records(content: pa.Buffer) -> Iterator[tuple]:
    data = memoryview(content)
    if not _is_gzipped(data):
        yield from _parse_records(io.BufferedReader(pa.BufferReader(content)))
        return
    for is_valid, group in groupby(_iter_gzip_members(data), itemgetter(0)):
        members = map(itemgetter(1), group)
        if is_valid:
            # A record may span members, so read consecutive valid members as one stream.
            yield from _parse_records(
                io.BufferedReader(_ChunkedByteStream(chain.from_iterable(members)))
            )
        else:
            yield from chain.from_iterable(map(_recover_records, members))


def _is_gzipped(data: memoryview) -> bool:
    """Check whether a file is gzipped, using its first record if the leading bytes are corrupt."""
    for match in _MEMBER_OR_RECORD_START_PATTERN.finditer(data):
        if match[0] == b"WARC/":
            return False
        stream = io.BufferedReader(
            _ChunkedByteStream(_decompress_until_error(data, match.start()))
        )
        if match.start() == 0 or stream.read(5) == b"WARC/":
            return True
    return False


def _iter_gzip_members(data: memoryview) -> Iterator[tuple[bool, Iterable[bytes]]]:
    """Yield a validity flag and the decompressed chunks for each gzip member."""
    start = 0
    while start < len(data):
        buffered_chunks, size = [], 0
        try:
            for chunk, end in _decompress_member(data, start, _READ_CHUNK_BYTES):
                size += len(chunk)
                if size <= TARGET_CHUNK_BYTES:
                    buffered_chunks.append(chunk)
        except zlib.error:
            yield False, _decompress_until_error(data, start)
            # zlib may have read well into later members before failing, so rescan from this one.
            match = _MEMBER_START_PATTERN.search(data, start + 1)
            start = match.start() if match else len(data)
        else:
            # A member too large to buffer is decompressed again, now that its checksum is verified.
            yield True, (
                buffered_chunks
                if size <= TARGET_CHUNK_BYTES
                else _decompress_until_error(data, start, _READ_CHUNK_BYTES)
            )
            start = _PADDING_PATTERN.match(data, end).end()


def _decompress_member(
    data: memoryview, offset: int, chunk_size: int
) -> Iterator[tuple[bytes, int]]:
    """Decompress the member at ``offset``, yielding each chunk with the input offset reached."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if not (compressed := data[offset : offset + chunk_size]):
            raise zlib.error("member cut short")
        chunk = decompressor.decompress(compressed)
        offset += len(compressed) - len(decompressor.unused_data)
        yield chunk, offset


def _decompress_until_error(
    data: memoryview, offset: int, chunk_size: int = _RECOVERY_CHUNK_BYTES
) -> Iterator[bytes]:
    with suppress(zlib.error):
        yield from map(itemgetter(0), _decompress_member(data, offset, chunk_size))


def _recover_records(pieces: Iterable[bytes]) -> Iterator[tuple]:
    """Yield the recoverable records of a corrupt gzip member, followed by an error row.

    A record is recoverable if another record follows it and it matches its digest, if it has one.
    """
    records = _parse_records(io.BufferedReader(_ChunkedByteStream(pieces)))
    for (header, block, error), (_, _, next_error) in pairwise(records):
        if not error and next_error != _UNEXPECTED_BYTES_ERROR:
            digest_match = _DIGEST_PATTERN.search(header)
            if not digest_match or digest_match[1] == compute_warc_digest(block):
                yield header, block, None
    yield None, None, "damaged compression"


class _ChunkedByteStream(io.RawIOBase):
    """A readable stream backed by an iterable of byte chunks."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self._pieces = iter(pieces)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self._current.readinto(buffer)):
            if (chunk := next(self._pieces, None)) is None:
                break
            self._current = io.BytesIO(chunk)
        return bytes_read


def _parse_records(stream: BinaryIO) -> Iterator[tuple]:
    is_resyncing = False
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip() and not is_resyncing:
                is_resyncing = True
                yield None, None, _UNEXPECTED_BYTES_ERROR
            continue
        header_lines = [line]
        while (line := stream.readline()).strip():
            header_lines.append(line)
        header = b"".join(header_lines).rstrip(b"\r\n")
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        is_resyncing = not length_match
        if not length_match:
            yield None, None, "record without a length"
        elif len(block := stream.read(int(length_match[1]))) < int(length_match[1]):
            yield None, None, "record cut short"
        else:
            yield header.decode(errors="replace"), block, None


def _batch_records(records: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += sum(len(field) for field in record if field)
        if batch_bytes >= TARGET_CHUNK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
