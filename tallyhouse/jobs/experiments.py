"""Variant assignment, exposure and lift analysis for the site's A/B tests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import first_element
from tallyhouse.functions.dates import SECONDS_PER_DAY, elapsed_seconds
from tallyhouse.functions.values import all_not_null, finite_or_null
from tallyhouse.operators.experiments import (
    Cell,
    Experiment,
    assign_variants,
    evaluate_significance,
    get_post_exposure_events,
    compute_lift,
    fit_linear_regressions,
    check_sample_ratio,
)
from tallyhouse.operators.growth import compute_daily_growth, compute_retention_curve
from tallyhouse.sources.inputs import Inputs

EXPERIMENT_PAGE = "/tasks"
SIGNUP_PAGE = "/signup"
SIGNUP_API_PATH = "/api/v1/user"

BUTTON_COLOR = Experiment(
    "button_color_v3",
    cells=(
        Cell("control"),
        Cell("control", {"button_color": "Green"}),
        Cell("test", {"button_color": "Red"}),
        Cell("test", {"button_color": "Orange"}),
    ),
    fallbacks={"button_color": "blue"},
)

SIGNUP_OFFER = Experiment("signup_offer")

HYPOTHESES = ("revenue", "engagement", "signup_rate")

# Users assigned these button colors see tasks with even IDs. All other users see odd IDs.
EVEN_TASK_COLORS = ("Red", "Orange")


def user_assignments(
    inputs: Inputs, experiment: Experiment = BUTTON_COLOR
) -> DataFrame:
    """Return the assigned variant and parameters for each non-null user ID."""
    users = (
        inputs.read("web_events")
        .filter(all_not_null("user_id"))
        .select("user_id")
        .distinct()
    )
    return assign_variants(users, "user_id", experiment)


def get_exposed_users(inputs: Inputs) -> DataFrame:
    """Return each experiment page viewer's assignment, view count and first exposure time."""
    exposed_users = (
        inputs.read("web_events")
        .filter(
            (F.col("url") == EXPERIMENT_PAGE) & all_not_null("user_id", "event_time")
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("num_views"), F.min("event_time").alias("first_seen_at")
        )
    )
    return assign_variants(exposed_users, "user_id", BUTTON_COLOR)


def exposure_balance(inputs: Inputs) -> DataFrame:
    """Check exposed users for sample ratio mismatch across the experiment's cells."""
    return check_sample_ratio(get_exposed_users(inputs), BUTTON_COLOR)


def task_exposures(inputs: Inputs, task_ids: Sequence[int] = (1, 2)) -> DataFrame:
    """Return the tasks shown to each user on the experiment page."""
    even_ids, odd_ids = (
        F.lit(sorted({task_id for task_id in task_ids if task_id % 2 == parity})).cast(
            "array<int>"
        )
        for parity in (0, 1)
    )
    shown_ids = F.when(
        F.col("button_color").isin(*EVEN_TASK_COLORS), even_ids
    ).otherwise(odd_ids)
    return get_exposed_users(inputs).select(
        "user_id",
        F.explode(shown_ids).alias("task_id"),
        "button_color",
        "num_views",
        "first_seen_at",
    )


def compute_user_outcomes(
    inputs: Inputs, experiment: Experiment = BUTTON_COLOR
) -> DataFrame:
    """Compute outcome metrics per exposed user from events strictly after their first exposure."""
    url = F.col("url")
    page = F.when(url.isin(EXPERIMENT_PAGE, SIGNUP_PAGE, SIGNUP_API_PATH), url).alias(
        "page"
    )
    events = inputs.read("web_events")
    post_exposure = get_post_exposure_events(
        events, "user_id", "event_time", url == EXPERIMENT_PAGE, [page]
    )
    is_after_exposure = F.col("event_time") > F.col("entered_at")
    seconds_elapsed = elapsed_seconds("entered_at", "event_time")

    def outcome_flag(condition: Column) -> Column:
        return (F.count_if(is_after_exposure & condition) > 0).cast("int")

    outcomes = post_exposure.groupBy("user_id").agg(
        outcome_flag(F.col("page") == SIGNUP_PAGE).alias("visited_signup"),
        outcome_flag(F.col("page") == SIGNUP_API_PATH).alias("signed_up"),
        outcome_flag(seconds_elapsed >= 7 * SECONDS_PER_DAY).alias("retained"),
        F.count_if(is_after_exposure).alias("later_hits"),
        F.count_if(is_after_exposure & (seconds_elapsed < SECONDS_PER_DAY)).alias(
            "first_day_hits"
        ),
    )
    return assign_variants(outcomes, "user_id", experiment)


def variant_metrics(inputs: Inputs) -> DataFrame:
    """Compute sign-up page conversion, first-day events and retention after a week, by variant."""
    return (
        compute_user_outcomes(inputs)
        .groupBy("variant")
        .agg(
            F.count("*").alias("num_users"),
            F.sum("visited_signup").alias("num_converted"),
            F.avg("visited_signup").alias("conversion_rate"),
            F.avg("first_day_hits").alias("avg_first_day_hits"),
            F.avg("retained").alias("retained_rate"),
        )
    )


def button_lift(inputs: Inputs) -> DataFrame:
    """Compute the button experiment's lift in sign-up visits, completed sign-ups and engagement."""
    return compute_lift(
        compute_user_outcomes(inputs), ["visited_signup", "signed_up", "later_hits"]
    )


def compute_offer_outcomes(inputs: Inputs) -> DataFrame:
    """Return one row per product user with their offer variant, `signups` and `revenue`."""
    event_type = F.col("event_type")
    revenue = F.zeroifnull(
        F.sum(F.when(event_type == "purchase", finite_or_null("value")))
    )
    outcomes = (
        inputs.read("events")
        .filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            F.count_if(event_type == "signup").alias("signups"),
            revenue.alias("revenue"),
        )
    )
    return assign_variants(outcomes, "user_id", SIGNUP_OFFER)


def offer_lift(inputs: Inputs) -> DataFrame:
    """Compute the offer experiment's lift in sign-ups and revenue per user."""
    return compute_lift(compute_offer_outcomes(inputs), ["signups", "revenue"])


def decide_hypotheses(
    inputs: Inputs, level: float = 0.05, two_sided: Sequence[str] = ("engagement",)
) -> DataFrame:
    """Test for significant lift in revenue (offer) and in engagement and sign-up rate (button).

    Each test in `HYPOTHESES` is one-sided (test > control) unless listed in `two_sided`.
    """
    if unknown := set(two_sided) - set(HYPOTHESES):
        raise ValueError(f"there is no hypothesis {', '.join(sorted(unknown))}")
    button_metrics = {"later_hits": "engagement", "signed_up": "signup_rate"}
    button_outcomes = compute_user_outcomes(inputs).withColumnsRenamed(button_metrics)
    lifts = compute_lift(
        compute_offer_outcomes(inputs), ["revenue"], with_error=True
    ).unionByName(
        compute_lift(button_outcomes, list(button_metrics.values()), with_error=True)
    )
    return evaluate_significance(lifts, two_sided, level)


def variant_daily_growth(lists: DataFrame, day: date) -> DataFrame:
    """Compute daily growth accounting for each variant from user activity date lists."""
    return compute_daily_growth(
        assign_variants(lists, "user_id", BUTTON_COLOR), day, by=["variant"]
    )


def variant_retention(lists: DataFrame, day: date) -> DataFrame:
    """Compute the retention curve for each variant from user activity date lists."""
    return compute_retention_curve(
        assign_variants(lists, "user_id", BUTTON_COLOR), day, by=["variant"]
    )


def leading_metric_fit(
    lists: DataFrame, day: date, lead: int = 7, lag: int = 28
) -> DataFrame:
    """Fit a linear regression of later activity on early activity for each variant.

    Active days in a user's first `lead` days predict their active days in the next `lag` days.
    """
    first_active_date = first_element("dates_active")

    def count_active_days(start: int, num_days: int) -> Column:
        day_offsets = F.transform(
            "dates_active", lambda d: F.datediff(d, first_active_date)
        )
        return F.size(
            F.filter(
                day_offsets, lambda offset: offset.between(start, start + num_days - 1)
            )
        )

    eligible_users = lists.filter(
        F.datediff(F.lit(day), first_active_date) >= lead + lag - 1
    ).select(
        "user_id",
        count_active_days(0, lead).alias("early"),
        count_active_days(lead, lag).alias("late"),
    )
    assigned_users = assign_variants(eligible_users, "user_id", BUTTON_COLOR)
    regressions = fit_linear_regressions(assigned_users, ["variant"], "early", "late")
    return regressions.withColumnRenamed("num_units", "num_users")
