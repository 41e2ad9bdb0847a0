"""Random forests judged on rows that they were not fitted on."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.config import FEATURES, SEED
from signalframe.models import prepare
from signalframe.models.bundle import ModelBundle
from signalframe.models.classifiers import Forest
from signalframe.operators.reshape import numbered

# Blocks of hash values that fold numbers are counted by.
HASH_BITS = 12
# Jobs that run at the same time; the fit of one forest leaves executors idle between its passes.
PARALLEL_JOBS = 4


def fit_forest(train: DataFrame, n_trees: int = 100, max_depth: int = 20) -> ModelBundle:
    """Scaler and random forest fitted on ``train`` (the nineteen features and ``label``)."""
    return fit_forests(train, [(n_trees, max_depth)])[0]


def fit_forests(train: DataFrame, settings: Sequence[tuple[int, int]]) -> list[ModelBundle]:
    """What ``fit_forest`` gives for each (trees, depth), with one growth of the largest forest for all."""
    classes = prepare.class_list(train)
    params = prepare.scaler_params(prepare.fit_scaler(train))
    scaled = prepare.encode_labels(prepare.apply_scaler(train, params, keep=["label"]), classes)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(scaled).select(
        F.col("label_index").cast("double").alias("label_index"), "features").persist()
    try:
        n_train = vectors.count()
        grown = Forest.fit_depths(vectors, sorted({depth for _, depth in settings}), max(n for n, _ in settings))
    finally:
        vectors.unpersist()
    return [ModelBundle(Forest.kind, grown[depth].first_trees(n), classes, list(FEATURES), params, n_train=n_train)
            for n, depth in settings]


def with_folds(rows: DataFrame, folds: int, key: str, label: str = "label", seed: int = SEED) -> DataFrame:
    """Add ``fold``, 0 to ``folds`` - 1, each class spread over the folds as evenly as possible.

    The folds depend only on the keys, never on the order of rows.
    """
    drawn = rows.withColumn("__hash", F.xxhash64(F.col(key), F.lit(seed)))
    ranked = numbered(drawn, [label], F.shiftright("__hash", 64 - HASH_BITS), ["__hash", key])
    return ranked.select(*rows.columns, (F.col("number") % folds).cast("int").alias("fold"))


def run_side_by_side(jobs: Sequence[Callable]) -> list:
    """Results of all jobs, in their order. A few run at a time."""
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        return list(pool.map(lambda job: job(), jobs))
