"""Extract the main factors in the market's monthly returns with principal component analysis (PCA)."""

import datetime
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    greatest,
    inline,
    lit,
    struct,
    transform,
)

from quotemill.functions.numbers import dot
from quotemill.sources.scratch import checkpoint

MIN_VARIANCE_SHARE = 1e-6

_SCORES_SCHEMA = "ticker string, component int, score double, variance_share double"
_WEIGHTS_SCHEMA = "component int, month date, weight double"


class ReturnFactors(NamedTuple):
    """Each ticker's ``scores`` on the components, and the components' monthly ``weights``."""

    scores: DataFrame
    weights: DataFrame


class _Component(NamedTuple):
    number: int
    weights: list[float]
    score_of_mean: float
    variance_share: float


def fit_return_factors(
    profiles: DataFrame, months: Sequence[datetime.date], k: int = 3
) -> ReturnFactors:
    """Fit the top ``k`` principal components of the profiles, centred on each month's mean but not scaled.

    Each component has unit length, and its largest-magnitude weight is positive. Components with
    negligible explained variance are dropped, so identical profiles produce no rows.
    """
    spark = profiles.sparkSession
    profiles = checkpoint(profiles)
    components = _fit_pca(profiles, k)
    if not components:
        return ReturnFactors(
            spark.createDataFrame([], _SCORES_SCHEMA),
            spark.createDataFrame([], _WEIGHTS_SCHEMA),
        )
    score_structs = [
        struct(
            lit(component.number).alias("component"),
            (
                dot(col("returns"), lit(component.weights)) - component.score_of_mean
            ).alias("score"),
            lit(component.variance_share).alias("variance_share"),
        )
        for component in components
    ]
    weights = [
        (component.number, month, weight)
        for component in components
        for month, weight in zip(months, component.weights, strict=True)
    ]
    scores = profiles.select("ticker", inline(array(*score_structs)))
    return ReturnFactors(scores, spark.createDataFrame(weights, _WEIGHTS_SCHEMA))


def _fit_pca(profiles: DataFrame, k: int) -> list[_Component]:
    """Fit PCA on profiles scaled by the largest absolute return, which avoids overflow without changing the axes."""
    scale = profiles.agg(
        F.max(greatest(array_max("returns"), -array_min("returns")))
    ).first()[0]
    if not scale:
        return []
    if not np.isfinite(scale):
        raise ValueError(
            "A monthly return is infinite; remove the impossible closes first."
        )
    vectors = profiles.select(
        array_to_vector(transform("returns", lambda value: value / scale)).alias(
            "profile"
        )
    )
    mean, variance = vectors.select(
        Summarizer.metrics("mean", "variance").summary(col("profile"))
    ).first()[0]
    if not variance.toArray().any():
        return []
    model = PCA(k=k, inputCol="profile").fit(vectors)
    components = []
    for number, (axis, share) in enumerate(
        zip(model.pc.toArray().T, model.explainedVariance, strict=True), start=1
    ):
        weights = axis * np.sign(axis[np.abs(axis).argmax()])
        if share >= MIN_VARIANCE_SHARE:
            components.append(
                _Component(
                    number,
                    weights.tolist(),
                    float(mean.dot(weights)) * scale,
                    float(share),
                )
            )
    return components
