"""Array expressions and ordered aggregates shared by the other modules."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: Sequence | Mapping, data_type: str) -> Column:
    """Return a list or mapping as a single literal. ``lit`` would build one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda it would be re-evaluated for every element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so a downstream filter reads the result instead of re-evaluating the expression."""
    return F.explode(F.array(value))


def indices(count: Column) -> Column:
    """Return the array of integers from 0 to ``count - 1``, or an empty array if ``count`` is zero."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def slice_by_index(items: Column, start: Column, end: Column) -> Column:
    """Return ``items[start:end]`` (0-based), which must be non-empty. In a lambda, ``slice`` copies the whole array."""
    return F.transform(F.sequence(start, end - 1), lambda i: items[i])


def group_adjacent(items: Column, key: Callable[[Column], Column]) -> Column:
    """Group consecutive array elements that have the same key, in linear time."""

    def split_groups(array: Column) -> Column:
        def split_at(bounds: Column) -> Column:
            return F.transform(
                indices(F.size(bounds) - 1),
                lambda i: slice_by_index(array, bounds[i], bounds[i + 1]),
            )

        starts = F.filter(
            indices(F.size(array)),
            lambda i: (i == 0) | (key(array[i]) != key(F.get(array, i - 1))),
        )
        return let(F.concat(starts, F.array(F.size(array))), split_at)

    return let(items, split_groups)


def collect_list_ordered(value: Column | str, order_by: Column | str) -> Column:
    """Aggregate a group's values into an array sorted by ``order_by``."""
    item = F.named_struct(F.lit("place"), order_by, F.lit("value"), value)
    return F.sort_array(F.collect_list(item))["value"]


def concat_ordered(
    value: Column | str, order_by: Column | str, separator: str
) -> Column:
    """Aggregate a group's non-null strings into one delimited string, sorted by ``order_by``."""
    return F.array_join(collect_list_ordered(value, order_by), separator)
