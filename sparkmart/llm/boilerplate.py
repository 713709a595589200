"""Line deduplication by spread: removing the lines that many different sites share.

A line that one site repeats may be its content; a line found on many sites is a cookie notice, a
licence or a menu. Each line's sites are counted in a HyperLogLog sketch, which merges by
aggregation, so even a line on every page costs each task one small row. Only the lines whose
estimate is too close to the threshold to call are counted exactly. Everything runs in the JVM.

Lines end at a line feed and are compared without the ASCII white space at their ends. Blank lines
are never removed. All documents with a null site count as one site.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.columns import (
    WHITE_SPACE,
    document_join_key,
    pack_row_struct,
    bind_once,
    unpack_row_struct,
)
from sparkmart.operators.joins import lookup
from sparkmart.sources.scratch import materialize, materialized

# Copied pages put many lines on two or three sites; licence lines are found from four on.
MIN_SITES = 4
# A sketch has 2 to this power registers, once a line has enough sites to need them.
SKETCH_PRECISION = 12

# An estimate is trusted beyond this many standard errors, which fails once in a billion lines.
_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    documents: DataFrame,
    *,
    site: str = "source",
    min_sites: int = MIN_SITES,
    precision: int = SKETCH_PRECISION,
) -> DataFrame:
    """Remove from ``text`` every line that occurs on at least ``min_sites`` values of ``site``.

    Adds ``removed_lines``. Every row gives one row, whatever its id and however often it is
    repeated, and an empty table gives none. A null text stays null, a text that loses all its lines
    becomes empty, and texts of any length are read whole. Other columns are kept, unless they are
    called ``removed_lines``. A whole document that many sites copied is boilerplate too, so remove
    duplicates first if one copy should stay.
    """
    with materialized(extract_line_occurrences(documents, site)) as lines:
        sketches = build_line_site_sketches(lines, precision)
        shared = find_boilerplate_lines(lines, sketches, min_sites, precision)
        hits = lookup(lines, shared, ["line_hash"], "left_semi")
        cuts = materialize(
            hits.groupBy("identity").agg(F.collect_set("position").alias("cut"))
        )

    def remaining(parts):
        positions = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "cut")
        return F.array_join(F.transform(positions, lambda at: F.get(parts, at)), "\n")

    rows = lookup(
        pack_row_struct(documents, identity=document_join_key()), cuts, ["identity"]
    )
    cleaned = F.when(
        F.col("cut").isNotNull(), bind_once(F.split("row.text", "\n"), remaining)
    )
    return unpack_row_struct(
        rows,
        text=cleaned.otherwise(F.col("row.text")),
        removed_lines=F.coalesce(F.array_size("cut"), F.lit(0)).cast("long"),
    )


def extract_line_occurrences(documents: DataFrame, site: str = "source") -> DataFrame:
    """Each line's document ``identity``, ``site_hash``, ``position`` and 128-bit ``line_hash``."""
    # Coming from a generator, the text's hash is not put off and repeated for each of its lines.
    identity = F.explode(F.array(document_join_key())).alias("identity")
    identified = documents.select(identity, F.xxhash64(site).alias("site_hash"), "text")
    lines = identified.select(
        "*", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    content = F.btrim("line", F.lit(WHITE_SPACE))
    line_hash = F.unhex(F.md5(content)).alias("line_hash")
    return lines.filter(content != "").select(
        "identity", "site_hash", "position", line_hash
    )


def build_line_site_sketches(
    lines: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """A sketch of the ``sites`` of each ``line_hash``. It can be stored and merged with others."""
    return lines.groupBy("line_hash").agg(
        F.hll_sketch_agg("site_hash", precision).alias("sites")
    )


def merge_line_site_sketches(*sketches: DataFrame) -> DataFrame:
    """The sketches of several crawls as if they had been made from all their lines at once."""
    together = reduce(DataFrame.unionByName, sketches)
    return together.groupBy("line_hash").agg(F.hll_union_agg("sites").alias("sites"))


def find_boilerplate_lines(
    lines: DataFrame,
    sketches: DataFrame,
    min_sites: int = MIN_SITES,
    precision: int = SKETCH_PRECISION,
) -> DataFrame:
    """Each ``line_hash`` on at least ``min_sites`` sites, its ``sites``, and ``is_exact``."""
    if min_sites < 2:
        raise ValueError(f"min_sites must be at least 2, got {min_sites}")
    margin = min_sites * _MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**precision)
    estimates = sketches.select(
        "line_hash", F.hll_sketch_estimate("sites").alias("sites")
    )
    possible = materialize(
        estimates.filter(F.col("sites") >= round(min_sites - margin))
    )
    is_certain = F.col("sites") > math.ceil(min_sites + margin)

    doubtful = lookup(lines, possible.filter(~is_certain), ["line_hash"], "left_semi")
    counted = doubtful.groupBy("line_hash").agg(
        F.count_distinct("site_hash").alias("sites")
    )
    confirmed = counted.filter(F.col("sites") >= min_sites).withColumn(
        "is_exact", F.lit(True)
    )
    return (
        possible.filter(is_certain)
        .withColumn("is_exact", F.lit(False))
        .unionByName(confirmed)
    )
