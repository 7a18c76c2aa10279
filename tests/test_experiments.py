"""Tests for variant assignment and A/B test statistics."""

from __future__ import annotations

import hashlib
import math

import pytest

from tallyhouse.jobs.experiments import decide_hypotheses, task_exposures
from tallyhouse.operators.experiments import (
    Cell,
    Experiment,
    assign_variants,
    evaluate_significance,
    compute_lift,
    fit_linear_regressions,
    check_sample_ratio,
)
from tallyhouse.sources.inputs import Inputs
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import make_hit

UNEVEN_SPLIT_EXPERIMENT = Experiment(
    "uneven",
    [Cell("control", weight=9), Cell("test", {"size": 20})],
    fallbacks={"size": 12},
)


def test_assignment_is_deterministic_per_unit(frame):
    expected = [(None, None, None, None, None)]
    for unit in ["é", "", *map(str, range(40))]:
        bucket = int(hashlib.md5(f"uneven:{unit}".encode()).hexdigest()[:8], 16)
        assignment = (0, "control", 12) if bucket < 0.9 * 2**32 else (1, "test", 20)
        expected.append((unit, bucket, *assignment))
    assert_rows_equal(
        assign_variants(
            frame("unit string", expected), "unit", UNEVEN_SPLIT_EXPERIMENT
        ),
        expected,
    )


def test_detects_sample_ratio_mismatch(spark):
    units = assign_variants(spark.range(20_000), "id", UNEVEN_SPLIT_EXPERIMENT)
    assert all(
        abs(row[-1]) < 3
        for row in collect_rows(check_sample_ratio(units, UNEVEN_SPLIT_EXPERIMENT))
    )
    biased_sample = units.filter("variant = 'control' OR id < 16000")
    assert all(
        abs(row[-1]) > 5
        for row in collect_rows(
            check_sample_ratio(biased_sample, UNEVEN_SPLIT_EXPERIMENT)
        )
    )


def test_cells_require_positive_weights():
    with pytest.raises(ValueError, match="positive"):
        Experiment("empty", [Cell("control", weight=0)])


def test_welch_statistics_including_undefined_cases(frame):
    rows = [
        ("control", 1, 0, 1),
        ("control", 3, 0, None),
        *(("test", n, 0, n) for n in (2, 5, 8)),
    ]
    units = frame("variant string, spread int, flat int, sparse int", rows)
    assert_rows_equal(
        compute_lift(units, ["spread", "flat", "sparse"]),
        [
            ("spread", 2, 3, 2.0, 5.0, 1.5, 3 / math.sqrt(1 + 3), 16 / (1 + 9 / 2)),
            ("flat", 2, 3, 0.0, 0.0, None, None, None),
            ("sparse", 1, 3, 1.0, 5.0, 4.0, None, None),
        ],
    )


def test_linear_regression_handles_zero_variance(frame):
    points = {
        "line": [(1, 3), (2, 5)],
        "flat": [(1, 4), (2, 4)],
        "upright": [(1, 1), (1, 2)],
    }
    units = frame(
        "k string, x int, y int", [(k, *xy) for k in points for xy in points[k]]
    )
    assert_rows_equal(
        fit_linear_regressions(units, ["k"], "x", "y"),
        [
            ("line", 2, 2.0, 1.0, 1.0),
            ("flat", 2, 0.0, 4.0, None),
            ("upright", 2, None, None, None),
        ],
    )


def test_exposures_exclude_users_without_matching_task_parity(raw):
    inputs = raw(
        web_events=[make_hit(user, "2023-01-01", url="/tasks") for user in range(30)]
    )
    exposures = (
        task_exposures(inputs, task_ids=[4, 6, 6])
        .select("task_id", "button_color")
        .distinct()
    )
    assert_rows_equal(
        exposures, [(task, color) for task in (4, 6) for color in ("Red", "Orange")]
    )


def test_significance_uses_student_t_distribution(frame):
    rows = [("control", 0, 5), ("control", 2, 5), ("test", 6, 9), ("test", 8, 9)]
    units = frame("variant string, up int, flat int", rows).selectExpr(
        "*", "up AS any", "-up down"
    )
    lifts = compute_lift(units, ["up", "any", "down", "flat"], with_error=True)
    # Here t^2 = 18 with two degrees of freedom, for which the t-distribution has a closed form.
    p_value = (1 - math.sqrt(18 / 20)) / 2
    margin = 2 * 0.95 / math.sqrt(1 - 0.95**2)
    assert_rows_equal(
        evaluate_significance(lifts, two_sided=["any"]),
        [
            ("up", 6.0, 6 - margin, 6 + margin, p_value, True),
            ("any", 6.0, 6 - margin, 6 + margin, 2 * p_value, False),
            ("down", -6.0, -6 - margin, -6 + margin, 1 - p_value, False),
            ("flat", None, None, None, None, None),
        ],
    )


def test_returns_one_row_per_hypothesis_even_without_users(spark, raw, awkward_dir):
    results_without_users = collect_rows(
        decide_hypotheses(raw(web_events=[], events=[{"user_id": 1}]))
    )
    assert results_without_users == [
        (name, *[None] * 5) for name in ("engagement", "revenue", "signup_rate")
    ]
    for result in decide_hypotheses(Inputs(spark, awkward_dir), level=0.2).collect():
        assert result.ci_low < result.difference < result.ci_high
        assert result.significant == (result.p_value < 0.2)
