"""Extract key/value parameters from shop events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUE_TYPES = ("string", "int", "float", "double")


def event_param(params: Column, key: str, kind: str = "string") -> Column:
    """Return the ``kind``-typed value of the first parameter named ``key``, or null if absent.

    Uses a positional lookup because a ``filter`` lambda would disable whole-stage codegen for the
    scan, which makes flattening the event log more than twice as slow.
    """
    if kind not in VALUE_TYPES:
        raise ValueError(f"kind must be one of {VALUE_TYPES}, got {kind!r}")
    index = F.array_position(params["key"], key).cast("int") - 1
    return F.get(params, index)["value"][f"{kind}_value"]
