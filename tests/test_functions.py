"""Edge-case tests for column expressions."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import arrays, bitmaps, dates, lifecycle, values
from tallyhouse.jobs.players import SCORING_CUTS
from tallyhouse.jobs.traffic import CHANNEL_RULES
from tests.compare import assert_rows_equal

TODAY = date(2023, 3, 31)


@pytest.fixture
def check(frame):
    """Return a helper that checks expressions against `(*inputs, *expected)` test cases."""

    def assert_expressions(schema, expressions, cases):
        input_df = frame(schema, cases)
        result_columns = (
            column.alias(f"result_{n}") for n, column in enumerate(expressions)
        )
        assert_rows_equal(input_df.select("*", *result_columns), cases)

    return assert_expressions


def test_tier_thresholds_are_exclusive(check):
    cases = [(20.5, "star"), (20.0, "good"), (15.0, "average"), (10.0, "bad")]
    cases += [(None, "bad"), (math.nan, "bad")]
    check("pts double", [values.classify_tiers("pts", SCORING_CUTS)], cases)


def test_referrer_classification_uses_first_matching_rule(check):
    cases = [
        ("linkedin.example/?from=t.co", "Linkedin"),
        ("lnkd.example/?from=google", "Google"),
        ("market.com", "Twitter"),
        ("www.fennowick.example", "On Site"),
        ("GOOGLE", "GOOGLE"),
        ("taco", "taco"),
        (None, None),
    ]
    check(
        "referrer string", [values.classify_referrers("referrer", CHANNEL_RULES)], cases
    )


def test_nan_and_infinity_handling(check):
    cases = [(1.5, 1.5, 1.5), (math.nan, None, None), (-math.inf, -math.inf, None)]
    check("x double", [values.nan_to_null("x"), values.finite_or_null("x")], cases)


def test_uppercase_follows_unicode_rules(check):
    cases = [("straße ", "STRASSE "), ("véloxi", "VÉLOXI"), ("", ""), (None, None)]
    check("text string", [values.upper_unicode("text")], cases)


def test_month_start_and_week_start(check):
    cases = [
        (date(2023, 1, 1), date(2023, 1, 1), date(2022, 12, 26)),
        (date(2024, 2, 29), date(2024, 2, 1), date(2024, 2, 26)),
    ]
    check("day date", [dates.month_start("day"), dates.week_start("day")], cases)


def test_day_offsets_are_null_when_start_is_after_end(check):
    cases = [
        (TODAY, [0]),
        (TODAY - timedelta(2), [0, 1, 2]),
        (TODAY + timedelta(1), None),
    ]
    check("day date", [dates.day_offsets("day", F.lit(TODAY))], cases)


def test_time_functions_ignore_session_timezone_and_dst(check):
    cases = [
        (datetime(2023, 3, 12, 1), datetime(2023, 3, 12, 4, 0, 0, 999_999), 3 * 3600)
    ]
    check("a timestamp_ntz, b timestamp_ntz", [dates.elapsed_seconds("a", "b")], cases)
    cases = [
        (datetime(2023, 3, 31), TODAY),
        (datetime(1969, 12, 31, 23, 59), date(1969, 12, 31)),
    ]
    check("instant timestamp", [dates.utc_date("instant")], cases)


def test_append_treats_null_array_as_empty(check):
    cases = [([1], [2], [1, 2]), (None, [2], [2]), ([1], None, [1]), (None, None, None)]
    check(
        "a array<int>, b array<int>",
        [arrays.append_items(F.col("a"), F.col("b"))],
        cases,
    )


def test_first_and_last_array_elements(check):
    cases = [([1, 2], 1, 2), ([], None, None), (None, None, None)]
    check("a array<int>", [arrays.first_element("a"), arrays.last_element("a")], cases)


def test_set_slot_updates_only_target_position(check):
    cases = [
        (None, 7, [0, 7, 0]),
        ([4], None, [4, 0, 0]),
        ([4, 5, 6], 7, [4, 7, 6]),
        ([4, 5, 6], None, [4, 0, 6]),
    ]
    updated = arrays.set_slot(F.col("slots"), 2, F.col("value"), 3, F.lit(0))
    check("slots array<int>, value int", [updated], cases)


def test_overlay_preserves_slots_with_null_updates(check):
    cases = [
        ([1, 2], [None, 5], [1, 5]),
        (None, [None, 5], [0, 5]),
        ([1, 2], None, [1, 2]),
    ]
    overlay = arrays.overlay_slots(F.col("old"), F.col("new"), F.lit(0))
    check("old array<int>, new array<int>", [overlay], cases)


def test_bitmap_positions(check):
    def days_ago(*offsets):
        return [TODAY - timedelta(offset) for offset in offsets]

    cases = [
        (days_ago(0), 0, 2**31, 1),
        (days_ago(1, 1), 2**31, 2**30, 2),
        (days_ago(6, 7), 2**26 + 2**25, 2**25 + 2**24, 64),
        (days_ago(31), 2, 1, 0),
        (days_ago(-1, 32, 65), 0, 0, 0),
        ([], 0, 0, 0),
    ]
    today = F.lit(TODAY)
    bitmap_columns = [
        bitmaps.datelist_bitmap("dates", today),
        bitmaps.datelist_bitmap("dates", today, first_day=0),
        bitmaps.week_bitmap("dates", today),
    ]
    check("dates array<date>", bitmap_columns, cases)


def test_counts_active_days_per_bitmap_window(check):
    cases = [(2**31 + 2**25, 2, 0), (2**24 + 2**18, 0, 2), (2**17, 0, 0)]
    weekly_counts = [
        bitmaps.count_active_days("bits", 1, 7),
        bitmaps.count_active_days("bits", 8, 14),
    ]
    check("bits bigint", weekly_counts, cases)


def test_bitmap_width_must_fit_in_signed_long(spark):
    with pytest.raises(ValueError, match="width"):
        bitmaps.datelist_bitmap("dates", "day", width=64)


def test_daily_and_weekly_lifecycle_states(check):
    cases = [
        (True, None, "New", "New"),
        (True, 1, "Retained", "Retained"),
        (True, 7, "Resurrected", "Retained"),
        (True, 8, "Resurrected", "Resurrected"),
        (False, 1, "Churned", "Retained"),
        (False, 7, "Stale", "Retained"),
        (False, 8, "Stale", "Churned"),
        (False, 9, "Stale", "Stale"),
    ]
    input_columns = (F.col("active"), F.col("gap"))
    states = [
        lifecycle.daily_state(*input_columns),
        lifecycle.weekly_state(*input_columns),
    ]
    check("active boolean, gap int", states, cases)
