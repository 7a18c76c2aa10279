"""Helpers for cumulative history arrays and monthly arrays with one slot per day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def append_items(history: Column, items: Column) -> Column:
    """Concatenate two arrays. If either is null, return the other."""
    return F.coalesce(F.concat(history, items), history, items)


def first_element(items: Column | str) -> Column:
    """Return the first element, or null for an empty array."""
    return F.try_element_at(items, F.lit(1))


def last_element(items: Column | str) -> Column:
    """Return the last element, or null for an empty array."""
    return F.try_element_at(items, F.lit(-1))


def set_slot(
    slots: Column, index: int, value: Column, length: int, fill_value: Column
) -> Column:
    """Pad `slots` to `length` with `fill_value` and set `value` at the 1-based `index`.

    Writing each day to a fixed index instead of appending keeps reloads idempotent.
    """
    padded = append_items(slots, F.array_repeat(fill_value, length))
    return F.concat(
        F.slice(padded, 1, index - 1),
        F.array(F.coalesce(value, fill_value)),
        F.slice(padded, index + 1, length - index),
    )


def slots_from_map(values: Column, length: Column, fill_value: Column) -> Column:
    """Convert a map of 1-based index to value into a dense array of `length` elements."""
    return F.transform(
        F.array_repeat(values, length),
        lambda slot_map, index: F.coalesce(
            F.try_element_at(slot_map, index + 1), fill_value
        ),
    )


def overlay_slots(existing: Column, updates: Column, fill_value: Column) -> Column:
    """Coalesce element-wise, preferring `updates`, then `existing`, then `fill_value`."""
    return F.zip_with(
        F.coalesce(updates, existing),
        F.coalesce(existing, updates),
        lambda new, old: F.coalesce(new, old, fill_value),
    )
