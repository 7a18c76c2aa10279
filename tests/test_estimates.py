"""Tests that approximate results stay within their stated error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs.activity import USERS_CUMULATED, site_hits
from tallyhouse.jobs.engagement import predict_returns
from tallyhouse.jobs.quality import fill_with_medians
from tallyhouse.operators.return_model import fit_return_model
from tallyhouse.operators.rows import repeat_rows
from tallyhouse.plans.defaults import RUN_DATE
from tallyhouse.plans.events import approx_median_fill
from tallyhouse.plans.growth import user_return_model
from tallyhouse.plans.traffic import approx_host_visitors
from tallyhouse.sources.inputs import Inputs
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import make_hit

CUTOFF = date(2023, 3, 24)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.1") if request.param == "sample" else awkward_dir


def assert_near_rank(value, sorted_values, quantile):
    assert value in sorted_values
    assert bisect_right(sorted_values, value) / len(sorted_values) >= quantile - 0.005
    assert bisect_left(sorted_values, value) / len(sorted_values) <= quantile + 0.005


def compute_auc(labeled_scores) -> float:
    negatives = sorted(
        score for score, is_positive in labeled_scores if not is_positive
    )
    positives = [score for score, is_positive in labeled_scores if is_positive]
    u_statistic = (
        sum(bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives)
        / 2
    )
    return u_statistic / len(positives) / len(negatives)


def test_visitor_estimates_are_within_tolerance(spark, folder):
    hits = site_hits(Inputs(spark, folder), last=RUN_DATE).filter("host IS NOT NULL")
    visitors = defaultdict(list)
    for hit_row in hits.select("host", "event_date", "user_id").toArrow().to_pylist():
        visitors[hit_row["host"], hit_row["event_date"]].append(hit_row["user_id"])
    estimates = collect_rows(approx_host_visitors(spark, folder))
    assert {row[:2]: row[2] for row in estimates} == {
        k: len(v) for k, v in visitors.items()
    }
    for host, day, _, *counts in estimates:
        for estimate, window_days in zip(counts, (1, 7, day.day)):
            daily_visitors = (
                visitors.get((host, day - timedelta(n)), ()) for n in range(window_days)
            )
            exact = len(set().union(*daily_visitors) - {None})
            assert abs(estimate - exact) <= 0.05 * exact


def test_median_fill_report(spark, folder):
    columns = Inputs(spark, folder).read("game_details").toArrow().to_pydict()
    report = collect_rows(approx_median_fill(spark, folder))
    assert len(report) == 19
    for name, num_present, num_missing, fill_value, missing_after in report:
        present = sorted(
            v for v in columns[name] if v is not None and not math.isnan(v)
        )
        assert (num_present, num_missing) == (
            len(present),
            len(columns[name]) - len(present),
        )
        if present:
            assert missing_after == 0
            assert_near_rank(fill_value, present, 0.5)
        else:
            assert (fill_value, missing_after) == (None, num_missing)


def test_median_fill_replaces_only_missing_values(spark, raw, warehouse):
    points = (1.0, None, 2.5, math.nan, math.inf)
    rows = [{"game_id": n or None, "pts": pts} for n, pts in enumerate(points)]
    fill_with_medians(raw(game_details=rows), warehouse)
    filled = spark.table(f"{warehouse.namespace}.game_details_filled")
    expected = [(None, 1.0), (1, 2.5), (2, 2.5), (3, 2.5), (4, math.inf)]
    assert_rows_equal(filled.select("game_id", "pts"), expected)


def test_return_model_beats_recency_baseline_and_is_calibrated(spark, data_root):
    folder = str(data_root / "sf0.1")
    active_dates = dict(
        collect_rows(USERS_CUMULATED.snapshot(Inputs(spark, folder), CUTOFF))
    )
    predictions = collect_rows(user_return_model(spark, folder))
    assert {user for user, _, _ in predictions} == set(active_dates)
    recency_auc = compute_auc(
        [(active_dates[user][-1], returned) for user, _, returned in predictions]
    )
    assert compute_auc([row[1:] for row in predictions]) > recency_auc
    assert abs(sum(prob - returned for _, prob, returned in predictions)) < 0.05 * len(
        predictions
    )


def test_model_weights_are_stable_when_users_are_replicated(spark, data_root):
    snapshot = USERS_CUMULATED.snapshot(
        Inputs(spark, str(data_root / "sf0.01")), CUTOFF
    )
    replicated = repeat_rows(
        snapshot.withColumn("copies", F.lit(200)).repartition(8), "copies"
    )
    base_model = fit_return_model(snapshot, CUTOFF)
    replicated_model = fit_return_model(replicated, CUTOFF)
    assert replicated_model.weights == pytest.approx(base_model.weights, abs=0.05)


def test_hits_after_cutoff_do_not_leak_into_predictions(spark, awkward_dir):
    def predict_probabilities(snapshot_date):
        snapshot = USERS_CUMULATED.snapshot(Inputs(spark, awkward_dir), snapshot_date)
        return collect_rows(predict_returns(snapshot, CUTOFF).drop("returned"))

    assert predict_probabilities(CUTOFF) == predict_probabilities(RUN_DATE)


def test_return_probability_is_half_without_history(spark, raw):
    inputs = raw(
        web_events=[
            make_hit(1, "2023-03-24"),
            make_hit(1, "2023-03-31"),
            make_hit(2, "2023-03-25"),
        ]
    )
    assert_rows_equal(user_return_model(spark, inputs.folder), [(1, 0.5, True)])
