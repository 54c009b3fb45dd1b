"""Per-group linear regression computed from aggregate statistics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, pandas_udf


def linear_term(features: Sequence[Column | str]) -> Column:
    """Return the dot product of the features and the fitted ``slopes``, excluding the intercept."""
    columns = [
        col(feature) if isinstance(feature, str) else feature for feature in features
    ]
    return sum(col("slopes")[index] * column for index, column in enumerate(columns))


def fit_per_group(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    ridge: float = 0.0,
) -> DataFrame:
    """Fit a least-squares regression per group, returning its number of ``samples``, ``slopes`` and ``intercept``.

    Covariances are aggregated in Spark, so groups can be any size; only one small matrix per group is sent to
    Python. ``ridge`` is the weight of the L2 penalty on the slopes, added to the sum of squared errors.
    """
    dim = len(features)

    @pandas_udf("array<double>")
    def solve_slopes(
        cov_xx: pd.Series, cov_xy: pd.Series, counts: pd.Series
    ) -> pd.Series:
        matrices = (
            np.stack(cov_xx).reshape(-1, dim, dim)
            + np.eye(dim) * ridge / counts.to_numpy()[:, None, None]
        )
        # Scale to a unit diagonal so that small-magnitude features are not treated as constant.
        scales = np.sqrt(np.einsum("gii->gi", matrices))
        scales[scales == 0] = 1
        inverses = np.linalg.pinv(matrices / scales[:, :, None] / scales[:, None, :])
        return pd.Series(
            list(np.einsum("gij,gj->gi", inverses, np.stack(cov_xy) / scales) / scales)
        )

    moments = df.groupBy(*keys).agg(
        count("*").alias("samples"),
        array(
            *(covar_pop(left, right) for left in features for right in features)
        ).alias("_between"),
        array(*(covar_pop(feature, target) for feature in features)).alias(
            "_with_target"
        ),
        *(avg(column).alias(column) for column in (*features, target)),
    )
    fitted = moments.withColumn(
        "slopes", solve_slopes("_between", "_with_target", "samples")
    )
    return fitted.select(
        *keys,
        "samples",
        "slopes",
        (col(target) - linear_term(features)).alias("intercept"),
    )
