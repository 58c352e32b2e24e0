"""Grouping and averaging within an array column, without a shuffle or hash aggregation."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def group_by_key(entries: Column) -> Column:
    """Group an array of ``(key, value)`` structs into one ``(key, values)`` struct per key."""

    def group_sorted(sorted_entries: Column) -> Column:
        def mark_group_start(entry: Column, i: Column) -> Column:
            return F.when(
                ~entry["key"].eqNullSafe(F.get(sorted_entries, i - 1)["key"]), i
            )

        def build_group(start: Column, next_start: Column) -> Column:
            indices = F.sequence(
                start, F.coalesce(next_start, F.size(sorted_entries)) - 1
            )
            values = F.transform(indices, lambda i: sorted_entries[i]["value"])
            return F.struct(
                sorted_entries[start]["key"].alias("key"), values.alias("values")
            )

        def split_groups(starts: Column) -> Column:
            return F.transform(
                starts, lambda start, i: build_group(start, F.get(starts, i + 1))
            )

        return _evaluate_once(
            F.filter(
                F.transform(sorted_entries, mark_group_start), lambda i: i.isNotNull()
            ),
            split_groups,
        )

    return _evaluate_once(F.sort_array(entries), group_sorted)


def has_duplicates(values: Column) -> Column:
    """Check whether an array contains duplicate values."""
    return F.size(F.array_distinct(values)) < F.size(values)


def merge_by_key(entries: Column, key: str, array_field: str) -> Column:
    """Merge structs that share a ``key`` by concatenating their ``array_field`` arrays.

    Entries with a null in either field may be dropped. Input without duplicate keys is unchanged.
    """

    def to_key_value(entry: Column) -> Column:
        return F.struct(entry[key].alias("key"), entry[array_field].alias("value"))

    def flatten_group(group: Column) -> Column:
        return F.struct(
            group["key"].alias(key), F.flatten(group["values"]).alias(array_field)
        )

    valid = F.filter(
        entries, lambda entry: entry[key].isNotNull() & entry[array_field].isNotNull()
    )
    merged = F.transform(group_by_key(F.transform(valid, to_key_value)), flatten_group)
    return F.when(has_duplicates(entries[key]), merged).otherwise(entries)


def mean_or_zero(numbers: Column) -> Column:
    """Return the mean of an array, or 0 if it is empty. The array must not contain nulls."""

    def mean(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return total / F.greatest(F.size(values), F.lit(1))

    return _evaluate_once(numbers, mean)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` through a single-element array so that ``value`` is evaluated only once."""
    return F.transform(F.array(value), func)[0]
