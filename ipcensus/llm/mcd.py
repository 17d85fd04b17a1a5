"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

The MCD estimate is the mean and covariance of the fixed-size subset of a group's points with the
smallest covariance determinant. It is approximated with concentration steps, or C-steps (Rousseeuw
and Van Driessen, Technometrics 1999): refitting on the points closest to the current fit lowers the
determinant. Iteration starts from two deterministic initial estimates, as in Hubert, Rousseeuw and
Verdonck (2012). Ridge regularization keeps the covariance nonsingular when most points have the
same value in a dimension (Boudt et al., 2020).

Each C-step is one aggregation. Points are aggregated into narrow distance buckets, which are
selected in ascending order, so a group's points are never sorted or moved to a single partition.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipcensus.operators.joins import Lookup
from ipcensus.workspace import materialized, release

_FIT_KEY = ["group", "start"]
_RINGS_PER_LOG_UNIT = 16
_MAX_ITERATIONS = 25
# Iteration stops when no log determinant decreases by more than this.
_TOLERANCE = 0.01


@materialized
def fit(points: DataFrame, floors: Sequence[float], support: float) -> DataFrame:
    """Estimate the ``center`` and row-major ``precision`` matrix of vectors ``x`` per ``group``.

    ``floors`` is the minimum standard deviation of each dimension. ``support``, in [0.5, 1), is
    the fraction of points used for the estimate. ``points`` is scanned many times.
    """
    if not 0.5 <= support < 1:
        raise ValueError("the support must be at least a half and less than one")
    space = _FeatureSpace(floors)
    fits = Lookup.of(
        space.inverted(space.starts(points)).withColumn("log_det", F.lit(math.inf))
    )
    for _ in range(_MAX_ITERATIONS):
        prev_fits = fits
        fits = Lookup.of(space.inverted(space.concentrated(points, fits, support)))
        release(prev_fits.table)
        if fits.table.where(F.col("earlier") - F.col("log_det") > _TOLERANCE).isEmpty():
            break
    best_fit = F.min_by(
        F.struct("center", "scatter"), F.struct("log_det", "start")
    ).alias("best")
    factor = _consistency_factor(support, len(floors))
    corrected_df = (
        fits.table.groupBy("group")
        .agg(best_fit)
        .select("group", "best.*")
        .withColumn("scatter", F.transform("scatter", lambda entry: entry * factor))
    )
    return space.inverted(corrected_df).select("group", "center", "precision")


def squared_distance(size: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` (``size`` dimensions) from a joined fit."""
    deltas = [f"(x[{i}] - center[{i}])" for i in range(size)]
    terms = (
        f"{1 + (i < j)} * precision[{i * size + j}] * {deltas[i]} * {deltas[j]}"
        for i, j in combinations_with_replacement(range(size), 2)
    )
    return F.expr(" + ".join(terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = _chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _chi_square_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    half_x, cdf = x / 2, 0.0
    for shape in count(dof / 2):
        term = math.exp(shape * math.log(half_x) - half_x - math.lgamma(shape + 1))
        cdf += term
        if shape > half_x and term < 1e-17:
            return cdf


def _consistency_factor(support: float, size: int) -> float:
    """Return the factor that corrects the covariance of a normal distribution for trimming."""
    return support / _chi_square_cdf(chi_square_quantile(support, size), size + 2)


class _FeatureSpace:
    """Moment and matrix expressions for vectors with the given minimum standard deviations."""

    def __init__(self, floors: Sequence[float]) -> None:
        self.floors, self.size = floors, len(floors)
        axes = range(self.size)
        self.cells = [(i, j) for i in axes for j in axes]
        self.moments = {f"m{i}": f"x[{i}]" for i in axes}
        self.moments |= {
            f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in self.cells if i <= j
        }
        entries = (f"m{min(i, j)}_{max(i, j)} - m{i} * m{j}" for i, j in self.cells)
        self.center = F.array(*[f"m{i}" for i in axes]).alias("center")
        self.scatter = F.expr(f"array({', '.join(entries)})").alias("scatter")
        self.sweep = self._sweep()

    def starts(self, points: DataFrame) -> DataFrame:
        """Return two initial fits: mean and covariance, and median with ridge-only covariance."""
        # Rounding limits the number of distinct values that the exact median has to count.
        medians = [
            F.median(F.round(F.col("x")[axis] / min_std, 1)) * min_std
            for axis, min_std in enumerate(self.floors)
        ]
        means = [
            F.expr(f"avg({term}) AS {name}") for name, term in self.moments.items()
        ]
        zero_scatter = F.array_repeat(F.lit(0.0), len(self.cells)).alias("scatter")
        initial_fits = F.array(
            F.struct(F.lit("mean").alias("start"), self.center, self.scatter),
            F.struct(
                F.lit("median").alias("start"),
                F.col("medians").alias("center"),
                zero_scatter,
            ),
        )
        summary_df = points.groupBy("group").agg(
            F.array(*medians).alias("medians"), *means
        )
        return summary_df.select("group", F.inline(initial_fits))

    def concentrated(
        self, points: DataFrame, fits: Lookup, support: float
    ) -> DataFrame:
        """Run one C-step: compute the center and scatter of the points closest to each fit."""
        bucket = F.floor(
            F.log(squared_distance(self.size) + 1e-3) * _RINGS_PER_LOG_UNIT
        )
        sums = [F.expr(f"sum({term}) AS {name}") for name, term in self.moments.items()]
        buckets_df = (
            fits.join(points, ["group"])
            .groupBy(*_FIT_KEY, F.col("log_det").alias("earlier"), bucket.alias("ring"))
            .agg(F.count("*").alias("n"), *sums)
        )
        window = Window.partitionBy(_FIT_KEY)
        n = F.col("n")
        needed = (
            F.ceil(support * F.sum(n).over(window))
            - F.sum(n).over(window.orderBy("ring"))
            + n
        )
        means = [
            F.expr(f"sum(share * {name}) / sum(share * n) AS {name}")
            for name in self.moments
        ]
        return (
            buckets_df.withColumn("share", F.least(needed / n, F.lit(1.0)))
            .where("share > 0")
            .groupBy(*_FIT_KEY, "earlier")
            .agg(*means)
            .select(*_FIT_KEY, "earlier", self.center, self.scatter)
        )

    def inverted(self, fits_df: DataFrame) -> DataFrame:
        """Add the inverse and log determinant of the ridge-regularized scatter matrix."""
        return fits_df.select("*", F.inline(F.array(self.sweep)))

    def _sweep(self) -> Column:
        """Build an in-place Gauss-Jordan inversion. Positive definite input needs no row swaps."""

        def eliminate(state: Column, k: Column) -> Column:
            def at(row: Column, column: Column) -> Column:
                return state["precision"][row * self.size + column]

            def update_entry(value: Column, index: Column) -> Column:
                i = F.floor(index / self.size).cast("int")
                j = index % self.size
                return (
                    F.when((i == k) & (j == k), 1 / value)
                    .when(i == k, value / at(k, k))
                    .when(j == k, -value / at(k, k))
                    .otherwise(value - at(i, k) * at(k, j) / at(k, k))
                )

            return make_state(
                F.transform(state["precision"], update_entry),
                state["log_det"] + F.log(at(k, k)),
            )

        def make_state(matrix: Column, log_det: Column) -> Column:
            return F.struct(matrix.alias("precision"), log_det.alias("log_det"))

        ridge = F.lit([float(self.floors[i] ** 2 * (i == j)) for i, j in self.cells])
        covariance = F.zip_with(
            "scatter", ridge, lambda entry, ridge_term: entry + ridge_term
        )
        axes = F.sequence(F.lit(0), F.lit(self.size - 1))
        return F.aggregate(axes, make_state(covariance, F.lit(0.0)), eliminate)
