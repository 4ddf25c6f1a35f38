"""Minimum covariance determinant (MCD) estimation per group, implemented in pure Spark SQL.

The MCD estimate is the mean and covariance of the most tightly clustered subset of a group, which makes it robust to
outliers. It is fitted with concentration steps (Rousseeuw and Van Driessen, 1999): select the closest points under
the current estimate, then re-estimate from that subset. The determinant decreases with every step.

Each step is a single pre-aggregated pass over all points. Moments are summed into narrow distance bins and the
nearest bins are combined, so a group's points are never sorted or collected into a single task.

Each group is regularised by its own robust scales (Boudt et al., 2020): 1% of each coordinate's squared IQR-based
scale is added to its variance, which keeps the matrix invertible without masking the correlations.
If a quarter of the group equals the median in some coordinate, that scale is degenerate and a variance of 1 is used
instead. Such coordinates should therefore be expressed in units of the smallest meaningful difference.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.limits import MAX_BROADCAST_BYTES
from tidecast.operators.prepare import concat_tables
from tidecast.operators.skew import detect_hot_keys, salted_join
from tidecast.session import checkpoint_to_shared_folder

_BINS_PER_LOG_UNIT = 64
_RIDGE_FRACTION = 0.01
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Rounding limits the number of distinct values the exact percentile aggregation has to track.
_QUARTILE_STEPS = 64


def chi_square_cdf(value: float, degrees: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    half, shape = value / 2, degrees / 2
    log_terms = (
        (shape + k) * math.log(half) - half - math.lgamma(shape + k + 1)
        for k in range(int(value) + 100)
    )
    return sum(map(math.exp, log_terms)) if value > 0 else 0.0


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the squared Mahalanobis distance that covers the given fraction of normally distributed points."""
    low, high = 0.0, 200.0 + 10 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, degrees) < probability
            else (low, middle)
        )
    return high


def _upper_triangle_indices(dims: int) -> list[tuple[int, int]]:
    return list(itertools.combinations_with_replacement(range(dims), 2))


def squared_distance(dims: int) -> Column:
    """Return the squared Mahalanobis distance of array ``x``, given the ``center`` and ``precision`` columns."""
    terms = (
        f"{1 + (i != j)} * precision[{i * dims + j}] * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
        for i, j in _upper_triangle_indices(dims)
    )
    return F.expr(" + ".join(terms))


def _with_precision(estimates: DataFrame, dims: int) -> DataFrame:
    """Invert each ``covariance`` with the sweep operator. The determinant is the product of the pivots."""
    row = f"cell div {dims}"
    column = f"cell % {dims}"
    pivot = f"s.cells[k * {dims + 1}]"
    sweep_expr = f"""aggregate(
        sequence(0, {dims - 1}),
        named_struct('cells', covariance, 'log_det', 0D),
        (s, k) -> named_struct(
            'cells', transform(s.cells, (value, cell) -> CASE
                WHEN {row} = k AND {column} = k THEN -1 / {pivot}
                WHEN {row} = k OR {column} = k THEN value / {pivot}
                ELSE value - s.cells[{row} * {dims} + k] * s.cells[k * {dims} + {column}] / {pivot} END),
            'log_det', s.log_det + ln({pivot})))"""
    results = {
        "precision": F.expr("transform(swept.cells, value -> -value)"),
        "log_det": F.col("swept.log_det"),
    }
    return (
        estimates.withColumn("swept", F.expr(sweep_expr))
        .withColumns(results)
        .drop("swept")
    )


def _moments(dims: int) -> dict[str, str]:
    """Return the SQL expressions to sum over points: a count, the coordinates and their pairwise products."""
    products = {
        f"s{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _upper_triangle_indices(dims)
    }
    return {"n": "1D", **{f"s{i}": f"x[{i}]" for i in range(dims)}, **products}


def _estimate_exprs(dims: int, correction: float) -> list[str]:
    """Build SQL expressions for the ``center`` and regularised ``covariance`` from the summed moments."""
    cells = (
        f"{correction}D * (s{min(i, j)}_{max(i, j)} / n - s{i} / n * s{j} / n) + {int(i == j)} * ridge[{i}]"
        for i, j in itertools.product(range(dims), repeat=2)
    )
    means = (f"s{i} / n" for i in range(dims))
    return [
        f"array({', '.join(means)}) AS center",
        f"array({', '.join(cells)}) AS covariance",
    ]


def _initial_estimates(points: DataFrame, least_ridges: Sequence[float]) -> DataFrame:
    """Compute each group's ``ridge`` and two initial estimates: one classical and one quartile-based."""
    dims = len(least_ridges)
    sums = (F.expr(f"sum({value}) AS {name}") for name, value in _moments(dims).items())
    rounded = (
        F.rint(F.col("x")[i] * _QUARTILE_STEPS) / _QUARTILE_STEPS for i in range(dims)
    )
    quartiles = F.array(
        *(F.percentile(value, [0.25, 0.5, 0.75]) for value in rounded)
    ).alias("quartiles")

    def iqr_variance(q: Column, fraction: float) -> Column:
        has_spread = (q[0] < q[1]) & (q[1] < q[2])
        return F.when(
            has_spread, fraction * ((q[2] - q[0]) / _NORMAL_IQR) ** 2
        ).otherwise(1.0)

    scales = {
        "medians": F.transform("quartiles", lambda q: q[1]),
        "variances": F.transform("quartiles", lambda q: iqr_variance(q, 1.0)),
        "ridge": F.zip_with(
            "quartiles",
            F.lit(list(least_ridges)),
            lambda q, floor: F.greatest(iqr_variance(q, _RIDGE_FRACTION), floor),
        ),
    }
    diagonal = ", ".join(
        f"{int(i == j)} * variances[{i}]"
        for i, j in itertools.product(range(dims), repeat=2)
    )
    classical = f"struct(0 AS start, {', '.join(_estimate_exprs(dims, 1.0))})"
    robust = f"struct(1 AS start, medians AS center, array({diagonal}) AS covariance)"
    group_stats = points.groupBy("group").agg(quartiles, *sums).withColumns(scales)
    return group_stats.selectExpr(
        "group", "ridge", f"inline(array({classical}, {robust}))"
    )


def _concentration_step(
    points_with_estimates: DataFrame, dims: int, support: float
) -> DataFrame:
    """Sum the moments of each group's closest ``support`` fraction, weighting the boundary bin proportionally."""
    distance_bin = F.floor(F.log1p(squared_distance(dims)) * _BINS_PER_LOG_UNIT).alias(
        "ring"
    )
    estimate_keys = ["group", "start"]
    bins = points_with_estimates.groupBy(*estimate_keys, distance_bin)
    bins = bins.agg(
        *(F.expr(f"sum({value}) AS {name}") for name, value in _moments(dims).items())
    )
    distance_window = Window.partitionBy("group", "start").orderBy("ring")
    total = F.sum("n").over(
        distance_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    n_selected = F.least(
        "n", F.ceil(total * support) - F.sum("n").over(distance_window) + F.col("n")
    )
    weighted = bins.withColumn("weight", n_selected / F.col("n")).filter(
        F.col("weight") > 0
    )
    return weighted.groupBy(estimate_keys).agg(
        *(F.expr(f"sum(weight * {name}) AS {name}") for name in _moments(dims))
    )


def fit_mcd(
    points: DataFrame,
    dims: int,
    support: float = 0.75,
    tolerance: float = 0.01,
    least_ridges: Sequence[float] | None = None,
) -> DataFrame:
    """Fit the ``center`` and row-major ``covariance`` and ``precision`` matrices for each ``group`` of points ``x``.

    ``support`` is the fraction of each group used for its estimate. The covariance is scaled to be consistent for
    normally distributed data, and ``least_ridges`` gives the minimum ridge added to each variance. An estimate is
    iterated while its log-determinant decreases by more than ``tolerance``. The ridge bounds the log-determinant from
    below, so every estimate converges without an iteration limit.
    """
    if not 0.5 <= support <= 1 or tolerance <= 0:
        raise ValueError(
            "support must lie between 0.5 and 1, and tolerance must be positive."
        )
    correction = support / chi_square_cdf(chi_square_quantile(support, dims), dims + 2)
    initial = _with_precision(
        _initial_estimates(points, least_ridges or [0.0] * dims), dims
    )
    active = checkpoint_to_shared_folder(initial.withColumn("log_det", F.lit(math.inf)))
    # The active set only shrinks, so a single broadcast size check covers all iterations.
    can_broadcast = active.count() * 16 * (dims + 2) ** 2 <= MAX_BROADCAST_BYTES.of(
        points.sparkSession
    )
    hot_keys = None if can_broadcast else detect_hot_keys(points, ["group"])
    converged = []
    while not converged or not active.isEmpty():
        current = F.broadcast(active) if can_broadcast else active
        sums = _concentration_step(
            salted_join(points, current, ["group"], hot_keys, points.columns),
            dims,
            support,
        )
        prev = current.select(
            "group", "start", "ridge", F.col("log_det").alias("previous")
        )
        estimates = sums.join(prev, ["group", "start"]).selectExpr(
            *prev.columns, *_estimate_exprs(dims, correction)
        )
        updated = checkpoint_to_shared_folder(_with_precision(estimates, dims))
        has_improved = F.col("log_det") < F.col("previous") - tolerance
        active = updated.filter(has_improved).drop("previous")
        converged.append(updated.filter(~has_improved))
    best = F.min_by(
        F.struct("center", "covariance", "precision"), F.struct("log_det", "start")
    )
    return (
        concat_tables(converged)
        .groupBy("group")
        .agg(best.alias("best"))
        .select("group", "best.*")
    )
