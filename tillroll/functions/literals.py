"""Helpers for passing fitted parameters to Spark as literals.

Parameters are serialized to a single JSON string, which Catalyst constant-folds. Generated code references
the constant instead of inlining it, so an iterative fit only compiles its code once.
"""

import dataclasses
import json
from collections.abc import Iterable, Mapping
from decimal import Decimal
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a literal of any nested type. Dataclasses and dictionaries become structs."""
    # Single quotes and dollar signs are special to the SQL parser, so replace them with JSON Unicode escapes.
    json_str = (
        json.dumps({"value": value}, default=_to_json)
        .replace("'", r"\u0027")
        .replace("$", r"\u0024")
    )
    return F.expr(
        f"from_json(r'{json_str}', 'value {data_type}', map('mode', 'FAILFAST')).value"
    )


def lookup_by_index(
    entries: Mapping[int, Any], index: Column, data_type: str
) -> Column:
    """Look up `entries[index]` in constant time, or null if absent. Indexes must be small and non-negative."""
    values = [entries.get(i) for i in range(max(entries, default=-1) + 1)]
    return F.get(nested_literal(values, f"array<{data_type}>"), index)


def create_small_df(spark: SparkSession, rows: Iterable[Any], schema: str) -> DataFrame:
    """Create a small DataFrame from dataclasses or dictionaries. Missing fields are null."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(list(rows), f"array<struct<{schema}>>"))
    )


def _to_json(value: Any) -> Any:
    if isinstance(value, (np.ndarray, np.generic)):
        return value.tolist()
    if isinstance(value, Decimal):
        return format(value, "f")
    return dataclasses.asdict(value)
