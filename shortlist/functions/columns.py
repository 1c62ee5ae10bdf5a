"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    from_json,
    lit,
    transform,
    unix_micros,
)
from pyspark.sql.types import ArrayType


def array_literal(values: Iterable, data_type: ArrayType | str) -> Column:
    """Build a typed array literal, sent to the JVM in one call. It may be empty or hold structs."""
    return from_json(lit(json.dumps(list(values))), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate ``value`` for each element in a higher-order function.
    """
    return transform(array(value), func)[0]


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def ceil_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to Unix epoch seconds, rounding up."""
    return -floor_div(-unix_micros(timestamp), 1_000_000)


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")
