"""Per-group Mahalanobis distances from minimum covariance determinant (MCD) estimates.

See Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator"
(1999). A concentration step refits an estimate on the points nearest to it, which lowers the
determinant. Concentration runs from two deterministic initial estimates, the result with the lower
determinant is selected, and reweighting refits it on every point within a distance cutoff.

Every covariance is regularized by adding the identity, as in Boudt et al., "The minimum regularized
covariance determinant estimator" (2020). Coordinates must therefore be scaled so that one unit is a
negligible difference; a constant coordinate is then harmless.

The fit runs in Spark SQL over all points. Points are pre-aggregated by distance bucket before the
shuffle, so a group of any size sends few rows to the task that selects its nearest buckets.
"""

from itertools import count
from math import exp, lgamma, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    log1p,
    row_number,
    struct,
    to_json,
    when,
)

from apptally.llm.workspace import Workspace, materialize_result
from apptally.operators.skew import detect_hot_keys, skew_aware_join

# Maximum number of groups whose estimates are broadcast (a few megabytes).
BROADCAST_GROUPS = 10_000

# Key of the pooled group of all points, the fallback for groups that are too small.
_POOLED = ""
_BANDS_PER_LOG = 16
_REWEIGHTED_SHARE = 0.975
# Convergence tolerance on the point-weighted mean log-determinant, and the iteration limit.
_CONVERGED, _MAX_STEPS = 0.02, 20


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at `value` for `dof` degrees of freedom, using a power series."""
    total, half = 0.0, value / 2
    for power in count(dof / 2):
        term = exp(power * log(half) - half - lgamma(power + 1))
        total += term
        if power > half and term < 1e-17:
            return total


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


class _CovarianceExpressions:
    """Expressions over a `point` array, its group's mean `m{i}` and Cholesky factor `l{i}_{j}`."""

    def __init__(self, dimensions: int):
        self.dimensions = dimensions
        self._axes = range(dimensions)
        self._terms = {"n": "1.0D"} | {f"s{i}": f"point[{i}]" for i in self._axes}
        self._terms |= {
            f"s{i}_{j}": f"point[{i}] * point[{j}]" for i, j in self._triangle()
        }

    def moments(self) -> list[Column]:
        return [expr(f"sum({term}) AS {name}") for name, term in self._terms.items()]

    def weighted_moments(self) -> list[Column]:
        return [expr(f"sum(weight * {name}) AS {name}") for name in self._terms]

    def median_start(self) -> list[Column]:
        """Return aggregates for an initial estimate at the medians, with identity covariance."""
        medians = [
            f"percentile_approx(point[{i}], 0.5, 1000) AS m{i}" for i in self._axes
        ]
        identity = [f"{float(i == j)}D AS l{i}_{j}" for i, j in self._triangle()]
        return [
            *map(
                expr, ["sum(1.0D) AS n", "0.0D AS log_determinant", *medians, *identity]
            )
        ]

    def estimate(self, moments: DataFrame, fraction: float) -> DataFrame:
        """Compute mean and Cholesky factor from the moments of each group's nearest `fraction`."""
        # Trimming underestimates the covariance of normal data; this factor corrects for it.
        consistency_factor = 1.0
        if fraction < 1:
            cutoff = chi_square_quantile(fraction, self.dimensions)
            consistency_factor = fraction / chi_square_cdf(cutoff, self.dimensions + 2)
        rows = moments.selectExpr("*", *(f"s{i} / n AS m{i}" for i in self._axes))

        def build_residual(i: int, j: int) -> str:
            covariance = (
                f"{consistency_factor}D * (s{i}_{j} / n - m{i} * m{j}) + {int(i == j)}"
            )
            return " - ".join([covariance, *(f"l{i}_{k} * l{j}_{k}" for k in range(j))])

        for j in self._axes:
            pivot = f"sqrt({build_residual(j, j)})"
            factor_column = (
                f"({build_residual(i, j)}) / {pivot} AS l{i}_{j}"
                for i in self._axes[j:]
            )
            rows = rows.selectExpr("*", *factor_column)
        log_determinant = " + ".join(f"2 * ln(l{i}_{i})" for i in self._axes)
        sum_columns = [name for name in self._terms if name != "n"]
        return rows.withColumn("log_determinant", expr(log_determinant)).drop(
            *sum_columns
        )

    def with_distance(self, rows: DataFrame) -> DataFrame:
        """Add the squared Mahalanobis `distance`, computed by forward substitution."""
        for i in self._axes:
            residual = " - ".join(
                [f"point[{i}] - m{i}", *(f"l{i}_{j} * z{j}" for j in range(i))]
            )
            rows = rows.withColumn(f"z{i}", expr(f"({residual}) / l{i}_{i}"))
        return rows.withColumn(
            "distance", expr(" + ".join(f"z{i} * z{i}" for i in self._axes))
        )

    def _triangle(self) -> list[tuple[int, int]]:
        return [(i, j) for i in self._axes for j in range(i + 1)]


class _SkewSafeGroupJoin:
    """Joins rows to a table with a few rows per `group`, using a broadcast or skew-aware join."""

    def __init__(self, rows: DataFrame, group_count: int):
        self._crowded = None
        if group_count > BROADCAST_GROUPS:
            self._crowded = detect_hot_keys(rows, "group") | (col("group") == _POOLED)

    def __call__(
        self, rows: DataFrame, per_group: DataFrame, how: str = "inner"
    ) -> DataFrame:
        if self._crowded is None:
            return rows.join(broadcast(per_group), "group", how)
        return skew_aware_join(rows, per_group, ["group"], how, self._crowded)


def _compute_trimmed_moments(
    distances: DataFrame, exprs: _CovarianceExpressions, fraction: float
) -> DataFrame:
    """Compute the moments of the nearest `fraction` of points, prorating the last bucket."""
    bucket = floor(log1p("distance") * _BANDS_PER_LOG).alias("band")
    window = Window.partitionBy("group", "start")
    n_preceding = F.sum("n").over(window.orderBy("band")) - col("n")
    n_needed = fraction * F.sum("n").over(window) - n_preceding
    return (
        distances.groupBy("group", "start", bucket)
        .agg(*exprs.moments())
        .withColumn("weight", least(n_needed / col("n"), lit(1.0)))
        .filter("weight > 0")
        .groupBy("group", "start")
        .agg(*exprs.weighted_moments())
    )


def _fit_reweighted_estimate(
    workspace: Workspace,
    points: DataFrame,
    eligible_groups: DataFrame,
    join: _SkewSafeGroupJoin,
    exprs: _CovarianceExpressions,
    support_fraction: float,
) -> DataFrame:
    """Fit one reweighted MCD estimate on `points` for each group in `eligible_groups`."""
    grouped = join(points, eligible_groups).groupBy("group")
    classical = exprs.estimate(grouped.agg(*exprs.moments()), 1.0)
    estimates = workspace.keep(
        classical.withColumn("start", lit("mean")).unionByName(
            grouped.agg(*exprs.median_start(), lit("median").alias("start"))
        )
    )
    previous_log_det = float("inf")
    for _ in range(_MAX_STEPS):
        moments = _compute_trimmed_moments(
            exprs.with_distance(join(points, estimates)), exprs, support_fraction
        )
        estimates = workspace.keep(exprs.estimate(moments, support_fraction))
        log_det = estimates.selectExpr("sum(n * log_determinant) / sum(n)").first()[0]
        if log_det is None or previous_log_det - log_det < _CONVERGED:
            break
        previous_log_det = log_det
    rank = row_number().over(
        Window.partitionBy("group").orderBy("log_determinant", "start")
    )
    best = estimates.withColumn("rank", rank).filter("rank = 1")
    cutoff = chi_square_quantile(_REWEIGHTED_SHARE, exprs.dimensions)

    def reweight(estimates: DataFrame) -> DataFrame:
        inliers = exprs.with_distance(join(points, estimates)).filter(
            col("distance") <= cutoff
        )
        return exprs.estimate(
            inliers.groupBy("group").agg(*exprs.moments()), _REWEIGHTED_SHARE
        )

    # Reweight twice: outliers inflate the raw covariance, so the first pass keeps too many points.
    return reweight(workspace.keep(reweight(best)))


def add_robust_distance(
    rows: DataFrame,
    group: Column,
    coordinates: list[Column],
    support_fraction: float,
    min_points: int,
) -> DataFrame:
    """Add `distance`, each row's squared Mahalanobis distance from its `group`'s robust estimate.

    `rows` is scanned many times, so it should be materialized. `group` is a struct whose null
    fields are treated as ordinary values. The estimate is based on the most concentrated
    `support_fraction` of a group's distinct points; without deduplication, repeated points would
    dominate that subset. A group with fewer than `min_points` falls back to the pooled estimate
    over all rows. The distance is null if the pooled group is also too small, and for a row with a
    null coordinate, which is excluded from the fit.
    """
    exprs = _CovarianceExpressions(len(coordinates))
    point = array(*coordinates)
    keyed = rows.select(
        struct("*").alias("row"),
        to_json(group).alias("group"),
        when(sum(coordinates).isNotNull(), point).alias("point"),
    )
    points = keyed.filter("point IS NOT NULL").select(
        explode(array("group", lit(_POOLED))).alias("group"), "point"
    )
    with Workspace(rows.sparkSession, "robust_covariance") as workspace:
        points = workspace.keep(points.distinct())
        group_sizes = points.groupBy("group").count()
        eligible_groups = workspace.keep(
            group_sizes.filter(col("count") >= min_points).select("group")
        )
        join = _SkewSafeGroupJoin(keyed, eligible_groups.count())
        fitted = _fit_reweighted_estimate(
            workspace, points, eligible_groups, join, exprs, support_fraction
        )
        estimates = materialize_result(fitted, "robust_estimates")
    matched = join(keyed, estimates.select("group", col("group").alias("own")), "left")
    assigned = matched.withColumn("group", coalesce("own", lit(_POOLED)))
    return exprs.with_distance(join(assigned, estimates, "left")).select(
        "row.*", "distance"
    )
