"""Tests for same-day funnels and page visit pairs."""

from __future__ import annotations

from collections import defaultdict
from itertools import product
from random import Random

import pytest

from tallyhouse.operators.funnels import (
    count_visit_pairs,
    compute_funnel_conversion,
    compute_step_funnel,
)
from tallyhouse.operators.rows import filter_by_event_date
from tallyhouse.sources.schemas import WEB_EVENTS
from tests.compare import assert_rows_equal
from tests.tables import make_hit


@pytest.fixture
def visits(frame):
    return lambda rows: filter_by_event_date(
        frame(WEB_EVENTS, [make_hit(u, time, url=url) for u, time, url in rows])
    )


def test_conversion_requires_strictly_later_goal_on_same_day(visits):
    events = visits(
        [
            *[(1, "2023-01-01 10:00", "/")] * 2,
            (1, "2023-01-01 11:00", "/goal"),
            (2, "2023-01-01 10:00", "/"),
            (2, "2023-01-01 10:00", "/goal"),
            (2, "2023-01-01 23:59", "/"),
            (2, "2023-01-02 00:00", "/goal"),
        ]
    )
    assert_rows_equal(
        compute_funnel_conversion(events, "/goal", min_visits=1), [("/", 2, 0.5)]
    )
    assert_rows_equal(compute_funnel_conversion(events, "/goal", min_visits=2), [])


def test_funnel_steps_must_occur_in_order(visits):
    journeys = {1: "abc", 2: "acb", 3: "bac", 4: "cb"}
    rows = [
        (u, f"2023-01-01 0{n}:00", url)
        for u in journeys
        for n, url in enumerate(journeys[u])
    ]
    expected = [(1, "a", 3, 1.0), (2, "b", 2, 2 / 3), (3, "c", 1, 1 / 3)]
    assert_rows_equal(compute_step_funnel(visits(rows), ["a", "b", "c"]), expected)


@pytest.mark.parametrize("block_size", [1, 7])
def test_visit_pairs_match_brute_force_across_block_sizes(
    visits, as_if_large, block_size
):
    rng = Random(block_size)
    times = [f"2023-01-0{day} 00:{minute:02}" for day in (1, 2) for minute in range(20)]
    rows = [
        (
            rng.choice([0] * 20 + list(range(9))),
            rng.choice(times),
            rng.choice("aaabcde"),
        )
        for _ in range(300)
    ]
    rows += [(0, time, f"flood {n}") for time in times[9:11] for n in range(40)]
    users_by_pair = defaultdict(list)
    for (user, time, url), (other_user, other_time, other_url) in product(
        set(rows), repeat=2
    ):
        if user == other_user and time[:10] == other_time[:10] and time < other_time:
            users_by_pair[url, other_url].append(user)
    expected = [
        (*urls, len(users), len(set(users))) for urls, users in users_by_pair.items()
    ]
    assert_rows_equal(count_visit_pairs(visits(rows), block_size), expected)
