"""Minimum covariance determinant (MCD) estimation for any number of groups, in pure Spark SQL.

Runs the concentration step of FAST-MCD (Rousseeuw and Van Driessen, Technometrics 1999) from a
deterministic, robust initial estimate: select the points nearest to the estimate, refit on them, and
repeat until the determinant converges. Each step is one aggregation over all points in all groups.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.skew import skew_aware_join
from orderlake.storage.scratch import materialize

# Rank points using distance bins about 1% wide to avoid sorting or collecting a group's points.
_BINS_PER_LOG_UNIT = 100
_INITIAL_ESTIMATE_DECIMALS = 3
_NORMAL_IQR = 1.349


def _cube_root_normal(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation to the cube root of a chi-square variable divided by `dof`."""
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, variance**0.5)


def chi_square_quantile(probability: float, dof: int) -> float:
    return dof * _cube_root_normal(dof).inv_cdf(probability) ** 3


def _consistency_factor(support_fraction: float, num_dims: int) -> float:
    """Return the ratio of a normal population's covariance to that of its central `support_fraction`."""
    return support_fraction / _cube_root_normal(num_dims + 2).cdf(
        (chi_square_quantile(support_fraction, num_dims) / (num_dims + 2)) ** (1 / 3)
    )


def squared_mahalanobis_distance(num_dims: int) -> Column:
    """Return the squared Mahalanobis distance of each row's `point`, using its `centre` and `precision` columns."""
    deviations = [
        F.col("point")[axis] - F.col("centre")[axis] for axis in range(num_dims)
    ]
    return sum(
        deviations[row]
        * deviations[column]
        * F.col("precision")[row * num_dims + column]
        * (1 if row == column else 2)
        for row, column in combinations_with_replacement(range(num_dims), 2)
    )


def _invert_matrix(matrix: Column, num_dims: int) -> Column:
    """Invert a row-major positive definite matrix by in-place Gauss-Jordan; return `precision` and `log_det`."""

    def eliminate_column(state: Column, axis: Column) -> Column:
        entries = state["precision"]
        pivot = entries[axis * num_dims + axis]

        def update_entry(value: Column, index: Column) -> Column:
            row = F.floor(index / num_dims).cast("int")
            column = index % num_dims
            pivot_row_value = (
                F.when(column == axis, 1.0).otherwise(entries[axis * num_dims + column])
                / pivot
            )
            reduced = (
                F.when(column == axis, 0.0).otherwise(value)
                - entries[row * num_dims + axis] * pivot_row_value
            )
            return F.when(row == axis, pivot_row_value).otherwise(reduced)

        log_det = state["log_det"] + F.log(pivot)
        return F.struct(
            F.transform(entries, update_entry).alias("precision"),
            log_det.alias("log_det"),
        )

    initial_state = F.struct(matrix.alias("precision"), F.lit(0.0).alias("log_det"))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(num_dims - 1)), initial_state, eliminate_column
    )


def _compute_initial_estimates(
    points: DataFrame, min_stddevs: Sequence[float], min_points: int
) -> DataFrame:
    """Compute initial estimates from medians and interquartile ranges.

    Rounding limits the number of distinct values the exact percentile has to track.
    """
    axes = range(len(min_stddevs))
    quartile_exprs = [
        F.percentile(
            F.round(F.col("point")[axis], _INITIAL_ESTIMATE_DECIMALS), [0.25, 0.5, 0.75]
        )
        for axis in axes
    ]
    quartiles = [F.col("quartiles")[axis] for axis in axes]
    inverse_variances = [
        1 / (((q[2] - q[0]) / _NORMAL_IQR) ** 2 + min_stddev**2)
        for q, min_stddev in zip(quartiles, min_stddevs)
    ]
    diagonal_precision = [
        inverse_variances[row] if row == column else F.lit(0.0)
        for row in axes
        for column in axes
    ]
    return (
        points.groupBy("group")
        .agg(F.count("*").alias("points"), F.array(*quartile_exprs).alias("quartiles"))
        .filter(F.col("points") >= min_points)
        .select(
            "group",
            F.array(*[q[1] for q in quartiles]).alias("centre"),
            F.array(*diagonal_precision).alias("precision"),
            F.lit(float("inf")).alias("log_det"),
        )
    )


class _ConcentrationStep:
    """A C-step that updates every group's estimate. Expressions are built once and reused across iterations."""

    def __init__(self, min_stddevs: Sequence[float], support_fraction: float):
        num_dims, point = len(min_stddevs), F.col("point")
        moment_terms = {f"m{axis}": point[axis] for axis in range(num_dims)}
        moment_terms |= {
            f"m{a}_{b}": point[a] * point[b]
            for a, b in combinations_with_replacement(range(num_dims), 2)
        }
        self._band = F.floor(
            F.log1p(squared_mahalanobis_distance(num_dims)) * _BINS_PER_LOG_UNIT
        ).alias("band")
        self._sums = [
            F.count("*").alias("points"),
            *[F.sum(term).alias(name) for name, term in moment_terms.items()],
        ]

        # The bin at the support boundary gets a fractional weight, so tied points are treated equally.
        group_window = Window.partitionBy("group")
        count = F.col("points")
        bin_weight = F.col("share")
        remaining_support = F.ceil(
            F.sum(count).over(group_window) * support_fraction
        ) - (F.sum(count).over(group_window.orderBy("band")) - count)
        self._share = F.least(
            F.greatest(remaining_support / count, F.lit(0.0)), F.lit(1.0)
        )
        self._means = [
            (F.sum(bin_weight * F.col(name)) / F.sum(bin_weight * count)).alias(name)
            for name in moment_terms
        ]

        def covariance(row: int, column: int) -> Column:
            central_moment = F.col(f"m{min(row, column)}_{max(row, column)}") - F.col(
                f"m{row}"
            ) * F.col(f"m{column}")
            return central_moment * _consistency_factor(support_fraction, num_dims) + (
                min_stddevs[row] ** 2 if row == column else 0.0
            )

        self._centre = F.array(*[f"m{axis}" for axis in range(num_dims)]).alias(
            "centre"
        )
        covariance_matrix = F.array(
            *[
                covariance(row, column)
                for row in range(num_dims)
                for column in range(num_dims)
            ]
        )
        self._inverse = F.inline(F.array(_invert_matrix(covariance_matrix, num_dims)))

    def __call__(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        return (
            skew_aware_join(points, estimates, ["group"], "inner")
            .groupBy("group", F.col("log_det").alias("last_log_det"), self._band)
            .agg(*self._sums)
            .withColumn("share", self._share)
            .groupBy("group", "last_log_det")
            .agg(*self._means)
            .select("group", "last_log_det", self._centre, self._inverse)
        )


def fit_mcd(
    points: DataFrame,
    min_stddevs: Sequence[float],
    min_points: int,
    support_fraction: float = 0.75,
    tolerance: float = 0.02,
    max_iterations: int = 30,
) -> DataFrame:
    """Estimate `centre`, `precision` and `log_det` from `point` for each `group` with at least `min_points` rows.

    Each estimate uses only `support_fraction` of its group, so the rest can be arbitrary outliers.
    `min_stddevs` sets a minimum standard deviation per dimension, which keeps the matrix non-singular
    when most points share a coordinate. Iteration stops once no group's log-determinant changes by
    more than `tolerance`, or after `max_iterations`.
    """
    concentration_step = _ConcentrationStep(min_stddevs, support_fraction)
    estimates = materialize(_compute_initial_estimates(points, min_stddevs, min_points))
    for _ in range(max_iterations):
        updated_estimates = materialize(concentration_step(points, estimates))
        estimates = updated_estimates.drop("last_log_det")
        if not updated_estimates.filter(
            F.abs(F.col("last_log_det") - F.col("log_det")) > tolerance
        ).count():
            break
    return estimates
