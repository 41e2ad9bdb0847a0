"""Jobs that compare forests: over settings, with the serving model, and on unseen recordings."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.config import CLASSES, FEATURES
from signalframe.functions.frame_stats import with_frame_statistics
from signalframe.models import prepare
from signalframe.models.bundle import ModelBundle
from signalframe.models.folds import fit_forest, fit_forests, run_side_by_side, with_folds
from signalframe.operators import metrics
from signalframe.operators.requests import first_deliveries, validated
from signalframe.plans.signals import signal_frames_from_samples
from signalframe.plans.training import load_serving_model, model_dir, split_rows
from signalframe.session import checkpoint_dir, dataset_dir
from signalframe.sources.feature_text import complete_rows
from signalframe.sources.tables import publish_table, read_table

FOLDS = 5
SETTINGS = tuple((trees, depth) for trees in (50, 100) for depth in (10, 20))


def _shares_right(bundles: list[ModelBundle], rows: DataFrame) -> list[float]:
    """Accuracy of each model on ``rows``, 0 where there are none."""
    right = (F.col("prediction") == F.col("label")).cast("double")
    scored = reduce(DataFrame.unionByName, (
        b.score(rows, keep=["label"]).select(F.lit(i).alias("i"), right.alias("right")) for i, b in enumerate(bundles)))
    found = dict(scored.groupBy("i").agg(F.avg("right")).collect())
    return [found.get(i) or 0.0 for i in range(len(bundles))]


def tune_forest(split: DataFrame, settings=SETTINGS, folds: int = FOLDS, key: str = "row_id") -> list[tuple]:
    """Judge each (trees, depth) on all folds of the train rows, then the best one on the test rows.

    Every fold is predicted by a scaler and forests fitted on the other folds. Returns (trees,
    depth, mean accuracy, chosen, test accuracy) rows; ties go to fewer trees, then less depth.
    """
    checkpoint_dir(split.sparkSession)
    train = with_folds(split.where("split = 'train'"), folds, key).checkpoint()

    def judge(k: int) -> list[float]:
        return _shares_right(fit_forests(train.where(F.col("fold") != k), settings), train.where(F.col("fold") == k))

    # The forests for the final test do not wait for the choice among them.
    jobs = [*(partial(judge, k) for k in range(folds)), partial(fit_forests, train, settings)]
    *shares, fitted = run_side_by_side(jobs)
    mean = {s: sum(own) / folds for s, own in zip(settings, zip(*shares))}
    best = min(settings, key=lambda s: (-mean[s], s))
    tested, = _shares_right([fitted[settings.index(best)]], split.where("split = 'test'"))
    return [(*s, mean[s], s == best, tested if s == best else None) for s in settings]


def tune_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and depth of the forest, chosen by cross-validation on the training split."""
    return spark.createDataFrame(
        tune_forest(split_rows(spark, tables_dir)),
        "num_trees int, max_depth int, cv_accuracy double, chosen boolean, test_accuracy double")


def confirmed_requests(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Valid scoring requests with a class found on inspection: request_id, features and label."""
    found = outcomes.where(F.col("actual").isin(*CLASSES)).groupBy("request_id").agg(F.first("actual").alias("label"))
    valid = validated(first_deliveries(requests)).where("error_code = 'ok'")
    return valid.join(found, "request_id").select(
        "request_id", *(F.col("features")[i].alias(f) for i, f in enumerate(FEATURES)), "label")


def retrain_with_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the forest again with confirmed requests added, and compare it with the serving model.

    Both are judged on confirmed requests that neither was fitted on. The new model is saved
    beside the serving one, which stays as it is.
    """
    current = load_serving_model(spark, tables_dir)
    requests, outcomes = (read_table(spark, tables_dir, t) for t in ("scoring_requests", "request_outcomes"))
    confirmed, known = run_side_by_side([
        lambda: publish_table(prepare.stratified_split(confirmed_requests(requests, outcomes), key="request_id"),
                              dataset_dir(spark, tables_dir, "tables", "confirmed_requests")),
        lambda: split_rows(spark, tables_dir)])
    added, held_out = (confirmed.where(F.col("split") == s) for s in ("train", "test"))
    columns = [*FEATURES, "label"]
    retrained = fit_forest(known.where("split = 'train'").select(columns)
                           .unionByName(added.select(columns)))
    scored = reduce(DataFrame.unionByName, (
        bundle.score(held_out, keep=["label"]).select(F.lit(name).alias("model"), "label", "prediction")
        for name, bundle in (("current", current), ("retrained", retrained))))
    cells = metrics.cell_counts(scored, "model", "label", "prediction")
    found = {r["g"]: r for r in metrics.accuracy(cells).join(metrics.weighted_metrics(cells), "g").collect()}
    n_test = held_out.count()
    value = lambda name, key: float(found[name][key]) if name in found else 0.0
    better = value("retrained", "accuracy") > value("current", "accuracy")
    retrained.n_test = n_test
    retrained.metrics = {k: value("retrained", k) for k in ("accuracy", "precision", "recall", "f1")}
    retrained.save(spark, model_dir(spark, tables_dir, "random_forest_retrained"))
    return spark.createDataFrame(
        [(name, bundle.n_train, n_test, *(value(name, k) for k in ("accuracy", "precision", "recall", "f1")),
          better == (name == "retrained")) for name, bundle in (("current", current), ("retrained", retrained))],
        "model string, n_train long, n_test long, accuracy double, precision double, recall double, "
        "f1 double, preferred boolean")


def diagnose(frames: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Name the fault of every file of ``frames(source_file, features, label)``.

    Files are dealt to groups by class, all frames of a file to one, and each group is judged by a forest
    fitted on the others. A file's class is the one with the highest mean probability over its
    frames. A file has no diagnosis if no other group has frames.
    """
    groups = with_folds(frames.select("source_file", "label").distinct(), folds, "source_file")
    checkpoint_dir(frames.sparkSession)
    rows = frames.join(groups.select("source_file", "fold"), "source_file").checkpoint()
    present = sorted(r[0] for r in rows.select("fold").distinct().collect())
    judged = [k for k in present if len(present) > 1]
    models = run_side_by_side([partial(lambda k: fit_forest(rows.where(F.col("fold") != k)), k) for k in judged])
    scored = [m.score(rows.where(F.col("fold") == k), keep=["source_file", "label"]) for k, m in zip(judged, models)]
    if not scored:
        return frames.select("source_file", "label", F.lit(0).cast("long").alias("n_frames"), F.lit("").alias(
            "predicted"), F.lit(0.0).alias("confidence")).limit(0)
    classes = reduce(DataFrame.unionByName, (s.select("source_file", "label", F.explode("probabilities").alias(
        "class", "p")) for s in scored)).groupBy("source_file", "label", "class").agg(
        F.count("*").alias("n_frames"), F.avg("p").alias("p"))
    return classes.groupBy("source_file", "label").agg(
        F.max("n_frames").alias("n_frames"), F.max_by("class", F.struct("p", "class")).alias("predicted"),
        F.max("p").alias("confidence"))


def diagnose_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw recordings to a diagnosis by a classifier that never saw the recording."""
    # Statistics read a frame many times, and a filter on them would compute them again. So frames
    # and features are both written first.
    features = publish_table(with_frame_statistics(signal_frames_from_samples(spark, tables_dir)),
                             dataset_dir(spark, tables_dir, "tables", "recording_features"))
    return diagnose(complete_rows(features).withColumnRenamed("label_original", "label"))
