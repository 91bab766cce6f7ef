"""General-purpose column helpers used across queries."""

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def has_traffic(*columns: str) -> Column:
    """Check that `bytes` is positive and the columns are non-null. Corrections are negative."""
    return all_not_null(*columns) & (F.col("bytes") > 0)


def null_safe_equal(
    left: DataFrame, right: DataFrame, columns: Iterable[str]
) -> Column:
    """Build a null-safe equi-join condition on the given columns."""
    return reduce(
        operator.and_, (left[name].eqNullSafe(right[name]) for name in columns)
    )


def nested_lit(value: list | dict, data_type: str) -> Column:
    """Build a nested literal. Unlike `lit`, this sends a value of any size in one JVM call."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def or_zero(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(0))


def sum_or_zero(column: Column | str) -> Column:
    return or_zero(F.sum(column))


def count_distinct_small(column: Column | str) -> Column:
    """Return an exact distinct count with no extra shuffle. A group's values must fit in one row."""
    return F.size(F.collect_set(column)).cast("long")


def traffic_aggregates() -> list[Column]:
    """Return the `records` and `total_bytes` aggregate expressions."""
    return [F.count("*").alias("records"), sum_or_zero("bytes").alias("total_bytes")]


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two positive integers and round up, without floating-point error."""
    return F.call_function("div", dividend + divisor - 1, F.lit(divisor))
