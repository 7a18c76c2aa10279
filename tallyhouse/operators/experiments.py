"""Variant assignment and statistical analysis for A/B experiments."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.values import as_column, all_not_null, first_match
from tallyhouse.operators.skew import lookup_join

BUCKETS = 1 << 32

SIGNIFICANCE_SCHEMA = """
    hypothesis string, difference double, ci_low double, ci_high double, p_value double,
    significant boolean
"""


@dataclass(frozen=True)
class Cell:
    """An experiment cell: its variant, parameter overrides and allocation weight."""

    variant: str
    parameters: Mapping[str, object] = field(default_factory=dict)
    weight: int = 1


@dataclass(frozen=True)
class Experiment:
    """A named allocation of units to cells. `fallbacks` holds each parameter's default."""

    name: str
    cells: Sequence[Cell] = (Cell("control"), Cell("test"))
    fallbacks: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.cells or any(cell.weight <= 0 for cell in self.cells):
            raise ValueError("an experiment needs cells with positive weights")

    def bucket(self, unit_col: Column | str) -> Column:
        """Hash the experiment name and unit to a deterministic bucket in [0, `BUCKETS`)."""
        digest = F.md5(
            F.concat(F.lit(f"{self.name}:"), as_column(unit_col).cast("string"))
        )
        return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")

    def cell(self, bucket: Column) -> Column:
        """Map a bucket to the index of its cell in `cells`."""
        cumulative_weights = list(accumulate(cell.weight for cell in self.cells))
        upper_bounds = (
            BUCKETS * weight // cumulative_weights[-1] for weight in cumulative_weights
        )
        return first_match(
            (bucket < bound, index) for index, bound in enumerate(upper_bounds)
        )


def assign_variants(df: DataFrame, unit_col: str, experiment: Experiment) -> DataFrame:
    """Add `bucket`, `cell`, `variant` and parameter columns, all null if the unit is null."""

    def lookup_by_cell(values: Sequence[object]) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("cell"))

    cell_configs = [
        {**experiment.fallbacks, **cell.parameters} for cell in experiment.cells
    ]
    parameter_names = dict.fromkeys(name for config in cell_configs for name in config)
    parameters = {
        name: lookup_by_cell([config.get(name) for config in cell_configs])
        for name in parameter_names
    }
    return (
        df.withColumn("bucket", experiment.bucket(unit_col))
        .withColumn("cell", experiment.cell(F.col("bucket")))
        .withColumns(
            {"variant": lookup_by_cell([cell.variant for cell in experiment.cells])}
            | parameters
        )
    )


def check_sample_ratio(units_df: DataFrame, experiment: Experiment) -> DataFrame:
    """Check assigned units for sample ratio mismatch (SRM), returning one row per `cell`.

    `z_score` is the observed minus expected count, in standard deviations. A value far from 0 means
    that exposure or logging differs between cells, which would bias any comparison of them.
    """
    total_weight = sum(cell.weight for cell in experiment.cells)

    def check_cell(index: int, cell: Cell) -> Column:
        expected_share = cell.weight / total_weight
        observed = F.count_if(F.col("cell") == index)
        expected = F.count("*") * expected_share
        return F.struct(
            F.lit(index).alias("cell"),
            F.lit(cell.variant).alias("variant"),
            observed.alias("num_units"),
            expected.alias("expected_units"),
            F.try_divide(
                observed - expected, F.sqrt(expected * (1 - expected_share))
            ).alias("z_score"),
        )

    checks = F.array(
        *(check_cell(index, cell) for index, cell in enumerate(experiment.cells))
    )
    return units_df.agg(checks.alias("checks")).select(F.inline("checks"))


def get_post_exposure_events(
    events_df: DataFrame,
    unit_col: str,
    time_col: str,
    is_exposure: Column,
    extra_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Return each exposed unit's events from its first exposure on, with that time as `entered_at`.

    The first exposure is included, so units with no later events still have a row. Only the unit,
    the time and `extra_cols` are carried through the join.
    """
    events_df = events_df.filter(all_not_null(unit_col, time_col))
    first_exposures_df = (
        events_df.filter(is_exposure)
        .groupBy(unit_col)
        .agg(F.min(time_col).alias("entered_at"))
    )
    joined_df = lookup_join(
        events_df.select(unit_col, time_col, *extra_cols),
        first_exposures_df,
        [unit_col],
    )
    return joined_df.filter(F.col(time_col) >= F.col("entered_at"))


def compute_lift(
    units_df: DataFrame,
    metrics: Sequence[str],
    control: str = "control",
    test: str = "test",
    with_error: bool = False,
) -> DataFrame:
    """Compare two variants on per-unit metrics, returning one row per `metric`.

    `lift` is the relative change in the mean. `t_stat` and `dof` are Welch's t-statistic and its
    degrees of freedom. Statistics that are undefined due to too few units or zero variance are null.
    `with_error` adds the `standard_error` of the difference in means.
    """

    def summarize_metric(metric: str) -> Column:
        fields = [F.lit(metric).alias("metric")]
        for arm, variant in (("control", control), ("test", test)):
            value = F.when(F.col("variant") == variant, F.col(metric).cast("double"))
            fields += [
                F.count(value).alias(f"n_{arm}"),
                F.avg(value).alias(f"mean_{arm}"),
                F.try_divide(F.var_samp(value), F.count(value)).alias(f"noise_{arm}"),
            ]
        return F.struct(*fields)

    def compute_dof_term(arm: str) -> Column:
        return F.try_divide(F.col(f"noise_{arm}") ** 2, F.col(f"n_{arm}") - 1)

    summary_df = units_df.agg(
        F.array(*map(summarize_metric, metrics)).alias("all")
    ).select(F.inline("all"))
    diff_variance = F.col("noise_control") + F.col("noise_test")
    return summary_df.select(
        "metric",
        "n_control",
        "n_test",
        "mean_control",
        "mean_test",
        (F.try_divide("mean_test", "mean_control") - 1).alias("lift"),
        F.try_divide(
            F.col("mean_test") - F.col("mean_control"), F.sqrt(diff_variance)
        ).alias("t_stat"),
        F.try_divide(
            diff_variance**2, compute_dof_term("control") + compute_dof_term("test")
        ).alias("dof"),
        *([F.sqrt(diff_variance).alias("standard_error")] if with_error else []),
    )


def evaluate_significance(
    lift_df: DataFrame, two_sided: Collection[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Run Welch's t-test on `compute_lift(with_error=True)` output, one row per `hypothesis`.

    Return the `difference` in means with its two-sided 1 - `alpha` confidence interval, the
    `p_value`, and whether it is `significant`. The test is one-sided (test > control) unless the
    metric is listed in `two_sided`. All of these are null if the test cannot be computed.
    """
    if not 0 < alpha < 1:
        raise ValueError(
            f"the significance level must lie between 0 and 1, not {alpha}"
        )
    # Spark has no function for Student's t-distribution, so use the bundled Apache Commons Math.
    distributions = (
        lift_df.sparkSession.sparkContext._jvm.org.apache.commons.math3.distribution
    )

    def run_t_test(row: Row) -> tuple:
        if row.t_stat is None or row.dof is None:
            return row.metric, None, None, None, None, None
        t_distribution = distributions.TDistribution(row.dof, 1e-12)
        difference = row.mean_test - row.mean_control
        margin = (
            t_distribution.inverseCumulativeProbability(1 - alpha / 2)
            * row.standard_error
        )
        if row.metric in two_sided:
            p_value = 2 * t_distribution.cumulativeProbability(-abs(row.t_stat))
        else:
            p_value = t_distribution.cumulativeProbability(-row.t_stat)
        interval = (difference - margin, difference + margin)
        return row.metric, difference, *interval, p_value, p_value < alpha

    return lift_df.sparkSession.createDataFrame(
        map(run_t_test, lift_df.collect()), SIGNIFICANCE_SCHEMA
    )


def fit_linear_regressions(
    units_df: DataFrame, group_cols: Sequence[str], x: str, y: str
) -> DataFrame:
    """Fit a least-squares regression of `y` on `x` per group, with `num_units` and `r_squared`.

    `slope` and `intercept` are null if `x` is constant, and `r_squared` is null if either column is.
    """
    variance_product = F.var_pop(x) * F.var_pop(y)
    return units_df.groupBy(*group_cols).agg(
        F.count("*").alias("num_units"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.try_divide(F.covar_pop(x, y) ** 2, variance_product).alias("r_squared"),
    )
