"""Helpers for composing column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    greatest,
    lit,
    transform,
    zip_with,
)


def to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once, regardless of how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def map_adjacent_pairs(
    items: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``combine`` to each pair of adjacent array elements; n elements give n - 1 results."""
    num_pairs = greatest(array_size(items) - 1, lit(0))
    return zip_with(F.slice(items, 1, num_pairs), F.slice(items, 2, num_pairs), combine)


def array_sum(numbers: Column) -> Column:
    """Sum an array of doubles. Return 0 if it is empty, or null if it or any element is null."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)
