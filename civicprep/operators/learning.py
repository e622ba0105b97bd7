"""Operators that train a model on a subset of a table's rows and score all of them.

Training and scoring run on the executors; model size is bounded, and grows with the number of
categories rather than rows. Every operator has a fallback for insufficient training data. The input is
read several times, so materialize it first if it is expensive to compute.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.sources.folders import materialize

_WORD_PATTERN = r"[\p{L}\p{N}][\p{L}\p{N}-]*+"
_NUM_WORD_BUCKETS = 1 << 14

# Feature hashing uses several buckets per distinct value, with the total clamped to these powers of two.
_BUCKETS_PER_VALUE = 8
_BUCKET_BITS_RANGE = (10, 22)


def with_text_class(
    df: DataFrame, text_col: str, label: Column, fallback: str, name: str
) -> DataFrame:
    """Add the class that naive Bayes predicts from the words in ``text_col``.

    ``label`` is the class for training rows and null otherwise; it is assumed to have low cardinality.
    Rows without words get the majority class, and ``fallback`` is used if no row is labelled.
    """
    words = F.array_distinct(
        F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(_WORD_PATTERN), 0)
    )
    hasher = HashingTF(
        inputCol="_words", outputCol="_features", numFeatures=_NUM_WORD_BUCKETS
    )
    features_df = hasher.transform(df.withColumns({"_words": words, "_class": label}))
    train_df = features_df.where(F.isnotnull("_class"))
    classes = sorted(train_df.agg(F.collect_set("_class")).first()[0])
    if len(classes) < 2:
        return df.withColumn(name, F.lit(classes[0] if classes else fallback))
    train_df = train_df.withColumn(
        "_label", F.array_position(F.lit(classes), F.col("_class")) - 1
    )
    model = NaiveBayes(
        featuresCol="_features", labelCol="_label", predictionCol="_predicted"
    ).fit(train_df)
    return model.transform(features_df).select(
        *df.columns, F.get(F.lit(classes), F.col("_predicted").cast("int")).alias(name)
    )


def with_probability(
    df: DataFrame, feature_cols: Sequence[str], label: Column, name: str, caution: float
) -> DataFrame:
    """Add the probability of an outcome, using logistic regression on categorical string columns.

    ``label`` is the outcome for training rows and null otherwise. ``caution`` sets the L2 regularization:
    it is the precision of a normal prior on each coefficient, so rare categories have little effect.
    Rows with the same features and label are aggregated into weighted samples before training.
    """
    weighted_df = (
        df.where(label.isNotNull())
        .groupBy(*feature_cols, label.cast("double").alias("_label"))
        .count()
    )
    weighted_df = materialize(weighted_df)
    cardinality = reduce(add, map(F.approx_count_distinct, feature_cols))
    weight = F.col("count")
    num_rows, num_positives, num_values = weighted_df.agg(
        F.sum(weight), F.sum(weight * F.col("_label")), cardinality
    ).first()
    if not num_positives or num_positives == num_rows or not num_values:
        return df.withColumn(
            name, F.lit(((num_positives or 0) + 1) / ((num_rows or 0) + 2))
        )

    bucket_bits = int(
        np.clip(
            math.ceil(math.log2(num_values * _BUCKETS_PER_VALUE)), *_BUCKET_BITS_RANGE
        )
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="_hashed", numFeatures=1 << bucket_bits
    )
    train_df = hasher.transform(weighted_df)
    # Every training iteration sends the driver one value per hash bucket, and most buckets are empty.
    features = _drop_unused_features("_hashed", train_df)
    model = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        weightCol="count",
        probabilityCol="_chances",
        regParam=caution / num_rows,
        standardization=False,
        tol=1e-4,
    ).fit(train_df.withColumn("_features", features))
    scored_df = model.transform(hasher.transform(df).withColumn("_features", features))
    return scored_df.select(*df.columns, vector_to_array("_chances")[1].alias(name))


def _drop_unused_features(vector_col: str, train_df: DataFrame) -> Column:
    """Compact sparse vectors to the features present in ``train_df``; the rest would get zero weight anyway."""
    sparse_vector = F.unwrap_udt(vector_col)
    used_indices = np.sort(
        train_df.select(F.explode(sparse_vector["indices"]))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )

    @F.arrow_udf(VectorUDT())
    def compact_vectors(vectors: pa.Array) -> pa.Array:
        vector_types, _, indices, values = vectors.flatten()
        old_indices, offsets = indices.flatten().to_numpy(), indices.offsets.to_numpy()
        new_indices = np.searchsorted(used_indices, old_indices).astype(np.int32)
        is_used = used_indices.take(new_indices, mode="clip") == old_indices
        offsets = np.append(0, is_used.cumsum())[offsets - offsets[0]]
        list_arrays = (
            pa.ListArray.from_arrays(offsets, flat[is_used])
            for flat in (new_indices, values.flatten().to_numpy())
        )
        sizes = np.full(len(vectors), len(used_indices), np.int32)
        return pa.StructArray.from_arrays(
            [vector_types, sizes, *list_arrays], [field.name for field in vectors.type]
        )

    return compact_vectors(sparse_vector)


def with_cluster(
    df: DataFrame, feature_cols: Sequence[str], k: int, name: str, seed: int = 0
) -> DataFrame:
    """Add a k-means cluster id from 0 to ``k - 1``. No cluster is empty given at least ``k`` distinct points.

    Duplicate points are aggregated into weighted samples before training. Ids follow centroid sort order.
    """
    points_df = materialize(df.groupBy(*feature_cols).count())
    centroids = [tuple(point) for point in points_df.select(*feature_cols).take(k + 1)]
    if len(centroids) > k:
        features_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol="_features"
        ).transform(points_df)
        model = KMeans(
            featuresCol="_features", weightCol="count", k=k, seed=seed, tol=1e-3
        ).fit(features_df)
        centroids = _fill_missing_centroids(
            points_df,
            feature_cols,
            [tuple(centroid.tolist()) for centroid in model.clusterCenters()],
            k,
        )
    return df.withColumn(name, _nearest_centroid(feature_cols, sorted(centroids)))


def _squared_distances(
    feature_cols: Sequence[str], centroids: Sequence[tuple]
) -> Column:
    squared_diffs = (
        [F.pow(F.col(name) - value, 2) for name, value in zip(feature_cols, centroid)]
        for centroid in centroids
    )
    return F.array(*(reduce(add, terms) for terms in squared_diffs)).cast(
        "array<double>"
    )


def _nearest_centroid(
    feature_cols: Sequence[str], centroids: Sequence[tuple]
) -> Column:
    distances = _squared_distances(feature_cols, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _fill_missing_centroids(
    points_df: DataFrame, feature_cols: Sequence[str], centroids: list[tuple], k: int
) -> list[tuple]:
    """Reseed each cluster that k-means left missing or empty at the point farthest from its nearest centroid."""
    while True:
        centroids = sorted(centroids)
        farthest_expr = F.max_by(
            F.struct(*feature_cols),
            F.array_min(_squared_distances(feature_cols, centroids)),
        )
        used_clusters, farthest_point = points_df.agg(
            F.collect_set(_nearest_centroid(feature_cols, centroids)), farthest_expr
        ).first()
        if len(used_clusters) == k:
            return centroids
        centroids = [
            *(centroids[index] for index in used_clusters),
            tuple(farthest_point),
        ]
