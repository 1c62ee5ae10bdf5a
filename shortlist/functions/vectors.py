"""Double-precision vector operations on array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exists, lit, zip_with


def dot(left: Column | str, right: Column | str) -> Column:
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def squared_norm(vector: Column | str) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def is_non_zero(vector: Column | str) -> Column:
    return exists(vector, lambda x: x != 0)
