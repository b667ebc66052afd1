"""Per-group minimum covariance determinant (MCD) estimation, using only Spark SQL.

Implements FAST-MCD (Rousseeuw and Van Driessen, 1999) with deterministic initialisation. Each
concentration step (C-step) refits on the half of a group closest to the current estimate, which
never increases the determinant. Here a step is one aggregation: moments are summed in narrow
distance bins, which are accumulated in ascending order until they cover half the group. No group
is sorted or collected into a single task, and there is no limit on the number of groups.

Every variance has a floor, as in the regularised MCD of Boudt et al. (2020). Without it, a
statistic that is 0 in most rows would make the covariance singular and all remaining rows outliers.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.frames import row_count
from tillflow.operators.joins import skew_lookup_join
from tillflow.operators.ranking import first_per_key
from tillflow.storage.scratch import IterationWorkspace, materialize

SUPPORT_FRACTION = 0.5
REWEIGHTING_QUANTILE = 0.975
MAX_STEPS = 20
LOG_DETERMINANT_TOLERANCE = 0.02
BINS_PER_DOUBLING = 8

# Values are quantised to multiples of 1 / GRID so that sums are exact regardless of row order.
GRID = 1 << 10


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    x, shape = value / 2, dof / 2
    terms = (
        (shape + k) * math.log(x) - x - math.lgamma(shape + k + 1) for k in range(400)
    )
    return sum(map(math.exp, terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0
    for _ in range(50):
        mid = (low + high) / 2
        is_below_quantile = chi_square_cdf(mid, dof) < probability
        low, high = (mid, high) if is_below_quantile else (low, mid)
    return high


class RobustCovariance:
    """MCD estimator fitted separately for each group defined by ``keys``.

    ``stddev_floors`` maps each feature column to its minimum standard deviation. An estimate has
    the columns ``mean_i``, ``factor_i_j`` (the Cholesky factor) and ``log_det``.
    """

    def __init__(self, keys: Sequence[str], stddev_floors: Mapping[str, float]):
        self._keys = list(keys)
        self._names = list(stddev_floors)
        self._floors = list(stddev_floors.values())
        self._axes = range(len(stddev_floors))
        self._pairs = [(i, j) for i in self._axes for j in range(i + 1)]
        self._moments = {f"sum_{i}": f"x_{i}" for i in self._axes}
        self._moments |= {f"sum_{i}_{j}": f"x_{i} * x_{j}" for i, j in self._pairs}
        self._moments["weight"] = "1D"

    def fit(self, df: DataFrame) -> DataFrame:
        """Fit a reweighted estimate per group. Persist ``df`` first, as every step reads it."""
        quantised_df = self._on_grid(df.select(*self._keys, *self._names)).drop(
            *self._names
        )
        replicated_df = quantised_df.selectExpr(
            "*", "explode(array('mean', 'median')) AS start"
        )
        with IterationWorkspace(df.sparkSession) as workspace:
            estimates_df = workspace.store(self._starts(quantised_df))
            for _ in range(MAX_STEPS):
                estimates_df = workspace.store(
                    self._concentrate(replicated_df, estimates_df)
                )
                if estimates_df.filter(f"gain > {LOG_DETERMINANT_TOLERANCE}").isEmpty():
                    break
            best_df = workspace.store(
                first_per_key(estimates_df, self._keys, ["log_det", "start"])
            )
            return materialize(self._reweight(quantised_df, best_df))

    def with_distance(self, df: DataFrame, estimates_df: DataFrame) -> DataFrame:
        """Add the Mahalanobis ``distance`` from the group's estimate, or null if it has none."""
        joined_df = skew_lookup_join(
            self._on_grid(df), estimates_df, self._keys, "left"
        )
        return self._measured(joined_df).select(
            *df.columns, F.expr("sqrt(squared) AS distance")
        )

    def _on_grid(self, df: DataFrame) -> DataFrame:
        features = enumerate(self._names)
        return df.selectExpr(
            "*", *(f"rint({col} * {GRID}) / {GRID} AS x_{i}" for i, col in features)
        )

    def _starts(self, df: DataFrame) -> DataFrame:
        """Build two initial estimates per group: mean and covariance, and medians with floors."""
        medians = (F.expr(f"median(x_{i}) AS median_{i}") for i in self._axes)
        stats_df = df.groupBy(*self._keys).agg(*self._sums(), *medians, row_count())
        covariance_cols = [f"cov_{i}_{j}" for i, j in self._pairs]
        mean_init = [
            "'mean' AS start",
            *(f"mean_{i}" for i in self._axes),
            *covariance_cols,
        ]
        median_init = [
            "'median' AS start",
            *(f"median_{i} AS mean_{i}" for i in self._axes),
        ]
        median_init += [f"0D AS {name}" for name in covariance_cols]
        init_expr = f"inline(array(struct({', '.join(mean_init)}), struct({', '.join(median_init)})))"
        initial_df = self._with_covariance(stats_df).selectExpr(
            *self._keys, "n_rows", init_expr
        )
        return self._factorised(initial_df).withColumn("log_det", F.lit(math.inf))

    def _concentrate(self, df: DataFrame, estimates_df: DataFrame) -> DataFrame:
        keys = [*self._keys, "start"]
        partition_clause = f"PARTITION BY {', '.join(keys)}"
        bins_df = (
            self._measured(skew_lookup_join(df, estimates_df, keys))
            .groupBy(
                *keys,
                F.expr(f"floor(log2(squared + 1E-4) * {BINS_PER_DOUBLING}) AS bin"),
            )
            .agg(*self._sums(), F.expr("max(log_det) AS before"))
            .selectExpr(
                "*",
                f"sum(weight) OVER ({partition_clause}) AS n_rows",
                f"sum(weight) OVER ({partition_clause} ORDER BY bin) - weight AS closer",
            )
        )
        support_size = f"ceil((n_rows + {len(self._axes) + 1}) * {SUPPORT_FRACTION}D)"
        bin_fraction = f"least(greatest(({support_size} - closer) / weight, 0), 1)"
        support_moments_df = bins_df.groupBy(*keys).agg(
            *(
                F.expr(f"sum({name} * {bin_fraction}) AS {name}")
                for name in self._moments
            ),
            F.expr("bigint(max(n_rows)) AS n_rows"),
            F.expr("max(before) AS before"),
        )
        updated_df = self._factorised(self._with_covariance(support_moments_df))
        return updated_df.selectExpr("* EXCEPT (before)", "before - log_det AS gain")

    def _reweight(self, df: DataFrame, raw_estimates_df: DataFrame) -> DataFrame:
        """Refit on all rows that are inliers under the raw MCD estimate."""
        raw_estimates_df = self._factorised(
            raw_estimates_df, self._consistency(SUPPORT_FRACTION)
        )
        is_inlier = (
            f"squared <= {chi_square_quantile(REWEIGHTING_QUANTILE, len(self._axes))}"
        )
        distances_df = self._measured(
            skew_lookup_join(df, raw_estimates_df, self._keys)
        )
        moments_df = distances_df.groupBy(*self._keys).agg(
            *self._sums(is_inlier), row_count()
        )
        scale = self._consistency(REWEIGHTING_QUANTILE)
        return self._factorised(self._with_covariance(moments_df), scale)

    def _consistency(self, fraction: float) -> float:
        """Return the covariance correction factor for a normal sample's central ``fraction``."""
        dof = len(self._axes)
        return fraction / chi_square_cdf(chi_square_quantile(fraction, dof), dof + 2)

    def _sums(self, condition: str = "true") -> list:
        moments = self._moments.items()
        return [
            F.expr(f"sum(IF({condition}, {term}, 0)) AS {name}")
            for name, term in moments
        ]

    def _with_covariance(self, moments_df: DataFrame) -> DataFrame:
        means_df = moments_df.selectExpr(
            "*", *(f"sum_{i} / weight AS mean_{i}" for i in self._axes)
        )
        return means_df.selectExpr(
            f"* EXCEPT ({', '.join(self._moments)})",
            *(
                f"sum_{i}_{j} / weight - mean_{i} * mean_{j} AS cov_{i}_{j}"
                for i, j in self._pairs
            ),
        )

    def _factorised(self, estimates_df: DataFrame, scale: float = 1.0) -> DataFrame:
        """Add the Cholesky factor of the scaled covariance plus variance floors, column-wise."""
        for j in self._axes:

            def build_residual(i: int) -> str:
                prior_terms = "".join(
                    f" - factor_{i}_{k} * factor_{j}_{k}" for k in range(j)
                )
                return f"({scale!r}D * cov_{i}_{j}{prior_terms})"

            pivot = f"sqrt({build_residual(j)} + {self._floors[j] ** 2!r}D)"
            off_diagonal = {
                f"factor_{i}_{j}": F.expr(f"{build_residual(i)} / {pivot}")
                for i in self._axes[j + 1 :]
            }
            estimates_df = estimates_df.withColumns(
                {f"factor_{j}_{j}": F.expr(pivot), **off_diagonal}
            )
        log_diagonal_sum = " + ".join(f"ln(factor_{i}_{i})" for i in self._axes)
        return estimates_df.withColumn("log_det", F.expr(f"2 * ({log_diagonal_sum})"))

    def _measured(self, df: DataFrame) -> DataFrame:
        """Add the ``squared`` Mahalanobis distance, computed by forward substitution."""
        for i in self._axes:
            prior_terms = "".join(f" - factor_{i}_{k} * z_{k}" for k in range(i))
            df = df.selectExpr(
                "*", f"(x_{i} - mean_{i}{prior_terms}) / factor_{i}_{i} AS z_{i}"
            )
        sum_of_squares = " + ".join(f"z_{i} * z_{i}" for i in self._axes)
        return df.selectExpr("*", f"{sum_of_squares} AS squared")
