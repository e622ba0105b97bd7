"""Linear regression that is robust to outliers."""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REFITS = 3

# The relative error of quantiles is 1 / accuracy. A low accuracy keeps their sketches small.
_QUANTILE_ACCURACY = 100

# A row is an inlier if its residual is at most this multiple of the median residual.
_INLIER_RESIDUAL_FACTOR = 3

# The initial fit keeps values up to this many interquartile ranges beyond the quartiles.
_OUTLIER_FENCE_FACTOR = 3


def robust_linear_fit(
    df: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> list[Column] | None:
    """Return expressions that predict each of ``targets`` from ``features``, or None if there are no rows.

    Least squares is solved from covariances, computed in one aggregation. The initial fit excludes
    values outside the IQR fences, and each refit excludes rows with large residuals under the previous fit.
    """
    columns = [*features, *targets]
    quartiles = df.agg(
        *(
            F.percentile_approx(name, [0.25, 0.75], _QUANTILE_ACCURACY)
            for name in columns
        )
    ).first()
    if quartiles[0] is None:
        return None
    fence_conditions = (
        F.col(name).between(
            q1 - _OUTLIER_FENCE_FACTOR * (q3 - q1),
            q3 + _OUTLIER_FENCE_FACTOR * (q3 - q1),
        )
        for name, (q1, q3) in zip(columns, quartiles)
        if q1 < q3
    )
    predictions = _fit_least_squares(
        df.where(reduce(and_, fence_conditions, F.lit(True))), features, targets
    )
    predictions = predictions or _fit_least_squares(df, features, targets)
    for _ in range(_REFITS):
        residual = F.sqrt(
            reduce(
                add,
                (
                    F.pow(predicted - F.col(name), 2)
                    for predicted, name in zip(predictions, targets)
                ),
            )
        )
        median_residual = df.agg(
            F.percentile_approx(residual, 0.5, _QUANTILE_ACCURACY)
        ).scalar()
        predictions = _fit_least_squares(
            df.where(residual <= _INLIER_RESIDUAL_FACTOR * median_residual),
            features,
            targets,
        )
    return predictions


def _fit_least_squares(
    df: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> list[Column] | None:
    columns = [*features, *targets]
    num_features = len(features)
    covariances = F.array(
        *(
            F.array(*(F.covar_pop(feature, column) for column in columns))
            for feature in features
        )
    )
    means, covariances = df.agg(F.array(*map(F.avg, columns)), covariances).first()
    if means[0] is None:
        return None
    covariances = np.nan_to_num(covariances, posinf=0, neginf=0)
    slopes = np.linalg.lstsq(
        covariances[:, :num_features], covariances[:, num_features:], rcond=1e-10
    )[0]
    centered_features = [F.col(name) - mean for name, mean in zip(features, means)]
    return [
        reduce(
            add,
            (
                feature * slope
                for feature, slope in zip(centered_features, target_slopes)
            ),
            F.lit(mean),
        )
        for mean, target_slopes in zip(means[num_features:], slopes.T.tolist())
    ]
