"""Predict from a user's date list whether they will return within a week."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import first_element, last_element
from tallyhouse.runtime import cached

HORIZON_DAYS = 7
FEATURE_COLUMNS = ("days_idle", "days_last_week", "days_last_month", "weeks_known")


@dataclass(frozen=True)
class ReturnModel:
    """A logistic regression model over user recency, frequency and tenure."""

    intercept: float
    weights: Sequence[float] = ()

    def score(self, datelists_df: DataFrame, as_of: date) -> DataFrame:
        """Add `return_probability` for users first seen by `as_of`, ignoring later activity."""
        logit = sum(
            (w * x for w, x in zip(self.weights, _build_feature_expressions())),
            F.lit(self.intercept),
        )
        features_df = _add_features(datelists_df, F.lit(as_of))
        return features_df.withColumn(
            "return_probability", 1 / (1 + F.exp(-logit))
        ).drop(*FEATURE_COLUMNS)


def returned_after(cutoff: Column) -> Column:
    """Return whether `dates_active` contains a date in the week after `cutoff`."""
    return F.exists(
        "dates_active", lambda day: F.datediff(day, cutoff).between(1, HORIZON_DAYS)
    )


def fit_return_model(
    datelists_df: DataFrame, as_of: date, weeks: int = 3
) -> ReturnModel:
    """Train on the last `weeks` full weeks ending on `as_of`, ignoring later activity.

    Examples with the same features and label are aggregated into one weighted row, so the optimiser
    iterates over far fewer rows than there are users. Coefficients are rounded so that scores do
    not depend on the order of floating-point summation across tasks.
    """
    cutoffs = [
        F.lit(as_of - timedelta(days=HORIZON_DAYS * n)) for n in range(1, weeks + 1)
    ]
    cutoff = F.col("_cutoff")
    examples_df = _add_features(
        datelists_df.withColumn("_cutoff", F.explode(F.array(*cutoffs))), cutoff
    )
    counts_df = examples_df.groupBy(
        *FEATURE_COLUMNS, returned_after(cutoff).cast("double").alias("label")
    ).count()
    with cached(counts_df) as weighted_df:
        label_counts = dict(weighted_df.groupBy("label").sum("count").collect())
        if len(label_counts) < 2:
            return ReturnModel(
                math.log(
                    (label_counts.get(1.0, 0) + 1) / (label_counts.get(0.0, 0) + 1)
                )
            )
        training_df = weighted_df.withColumn(
            "features", array_to_vector(F.array(*_build_feature_expressions()))
        )
        model = LogisticRegression(weightCol="count", regParam=0.01).fit(training_df)
    return ReturnModel(
        round(model.intercept, 6), model.coefficients.toArray().round(6).tolist()
    )


def _add_features(datelists_df: DataFrame, cutoff: Column) -> DataFrame:
    past_dates = F.filter("dates_active", lambda day: day <= cutoff)
    ages = F.transform(past_dates, lambda day: F.datediff(cutoff, day))
    features = {
        "days_idle": last_element("_ages"),
        "days_last_week": F.size(F.filter("_ages", lambda age: age < 7)),
        "days_last_month": F.size(F.filter("_ages", lambda age: age < 28)),
        "weeks_known": (first_element("_ages") / 7).cast("int"),
    }
    existing_users_df = datelists_df.filter(first_element("dates_active") <= cutoff)
    return (
        existing_users_df.withColumn("_ages", ages).withColumns(features).drop("_ages")
    )


def _build_feature_expressions() -> list[Column]:
    """Return each feature both raw and log-transformed, to model diminishing effects."""
    return [
        expr
        for name in FEATURE_COLUMNS
        for expr in (F.col(name).cast("double"), F.log1p(name))
    ]
