"""Small synthetic corpora for the tests."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "row identity digest key weight partition word bits _word _key_hash fingerprint cut position "
    "line_hash block shard_id draw ids count a.b"
).split()

PLAIN_TEXT = "the quiet harbour wakes when the first boats come home"
# Many lines, then one very long line, then one very long word.
_LINES = [
    " ".join(f"w{line * word % 4001}" for word in range(1, 61))
    for line in range(1, 701)
]
LONG_TEXT = "\n".join([*_LINES[:300], " ".join(_LINES[300:]), "an" * 30_000])

# Nulls, empty and very long texts, ties, a duplicate row, a duplicate ID, and int64 boundary IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (5, PLAIN_TEXT),
    (5, PLAIN_TEXT),
    (6, PLAIN_TEXT.replace(" ", " \t", 2)),
    (7, "Ünïcödé ÉCOLE\u00a0no-break 語言 🙂 \x00 end\x0bvertical\x1cseparator"),
    (7, "same id, other text"),
    (None, "a text without an id"),
    (None, PLAIN_TEXT),
    (-(2**63), "12 345 ?!"),
    (2**63 - 1, LONG_TEXT),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and extra string columns in up to 3 partitions."""
    columns = ["doc_id", "text", *extra_columns]
    schema = pa.schema(zip(columns, [pa.int64(), *[pa.string()] * (len(columns) - 1)]))
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a column for each internal column name, with a type that cannot be sorted or grouped."""
    return df.select(
        "*",
        *[F.create_map(F.lit(1), "doc_id").alias(n) for n in COLLIDING_COLUMN_NAMES],
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_random_text(rng: Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate ``num_words`` random words from a vocabulary of the given size."""
    return " ".join(f"v{rng.randrange(vocabulary)}" for _ in range(num_words))
