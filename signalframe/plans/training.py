"""Training, evaluation and batch-scoring jobs.

One stratified split (seed 42) is written once per input folder and read
back, which both keeps it for repeated evaluation and cuts the lineage
before the iterative fits.  The scaled training rows are persisted and
shared by the four fits.  Fitted models are saved as bundles under the
work folder; scoring jobs load the saved random forest.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.config import FEATURES, MODEL_ORDER
from signalframe.models import prepare
from signalframe.models.bundle import ModelBundle
from signalframe.models.classifiers import Boosted, Forest, KernelSVM, Logistic
from signalframe.operators import metrics
from signalframe.operators.drift import distribution_shift
from signalframe.operators.requests import first_deliveries, validated
from signalframe.operators.reshape import melt
from signalframe.operators.uploads import data_rows
from signalframe.plans.requests import validate_uploads
from signalframe.session import dataset_dir
from signalframe.sources.tables import publish_table, read_table

SERVING_MODEL = "random_forest"
METRIC_COLUMNS = ("model", "accuracy", "precision", "recall", "f1", "n_train", "n_test")


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.training_rows(read_table(spark, tables_dir, "feature_rows"))


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with their split, written once and read back."""
    path = dataset_dir(spark, tables_dir, "tables", "split")
    return publish_table(prepare.stratified_split(training_rows(spark, tables_dir)), path)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_rows(spark, tables_dir).select("row_id", "label", "split")


def fit_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaling statistics fitted on all training rows."""
    return prepare.fit_scaler(training_rows(spark, tables_dir))


def apply_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = training_rows(spark, tables_dir)
    params = prepare.scaler_params(prepare.fit_scaler(rows))
    return prepare.apply_scaler(rows, params, keep=["row_id"])


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = training_rows(spark, tables_dir)
    classes = prepare.class_list(rows)
    return prepare.encode_labels(rows.select("row_id", "label"), classes)


# ---------------------------------------------------------------- training

class _Prepared:
    def __init__(self, spark: SparkSession, tables_dir: str):
        split = split_rows(spark, tables_dir)
        train = split.where(F.col("split") == "train")
        test = split.where(F.col("split") == "test")
        self.classes = prepare.class_list(train)
        self.params = prepare.scaler_params(prepare.fit_scaler(train))
        va = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

        def vec(df: DataFrame) -> DataFrame:
            scaled = prepare.apply_scaler(df, self.params, keep=["row_id", "label"])
            return va.transform(prepare.encode_labels(scaled, self.classes)).select(
                "row_id", "label", "label_index", "features")
        self.train = vec(train).persist()
        self.test = vec(test).persist()
        self.n_train = self.train.count()
        self.n_test = self.test.count()
        # Variance of all scaled training values, for the kernel width.
        sq = sum((F.col(f) * F.col(f) for f in FEATURES[1:]), F.col(FEATURES[0]) ** 2)
        s1 = sum((F.col(f) for f in FEATURES[1:]), F.col(FEATURES[0]))
        scaled = prepare.apply_scaler(train, self.params)
        agg = scaled.agg(F.sum(sq).alias("q"), F.sum(s1).alias("s")).first()
        cells = self.n_train * len(FEATURES)
        var = agg["q"] / cells - (agg["s"] / cells) ** 2 if cells else 1.0
        self.gamma = 1.0 / (len(FEATURES) * var) if var > 0 else 1.0 / len(FEATURES)

    def release(self) -> None:
        self.train.unpersist()
        self.test.unpersist()


def _fit(kind: str, p: _Prepared):
    if kind == "logistic_regression":
        return Logistic.fit(p.train, p.n_train)
    if kind == "random_forest":
        return Forest.fit(p.train)
    if kind == "gradient_boosting":
        return Boosted.fit(p.train)
    if kind == "svm":
        return KernelSVM.fit(p.train, p.n_train, len(FEATURES), p.gamma)
    raise ValueError(f"unknown model {kind}")


def _evaluate(model, kind: str, p: _Prepared) -> dict:
    probs = model.probabilities(p.test.select("row_id", "label", "features"))
    classes = F.array(*[F.lit(c) for c in p.classes])
    pred = probs.select(F.lit(kind).alias("model"), "label", F.element_at(
        classes, F.array_position("prob", F.array_max("prob")).cast("int")).alias("predicted"))
    cells = metrics.cell_counts(pred, "model", "label", "predicted")
    row = metrics.accuracy(cells).join(metrics.weighted_metrics(cells), "g").first()
    return {"accuracy": float(row["accuracy"]), "precision": float(row["precision"]),
            "recall": float(row["recall"]), "f1": float(row["f1"])}


def model_dir(spark: SparkSession, tables_dir: str, kind: str) -> str:
    return dataset_dir(spark, tables_dir, "models", kind)


def train_models(spark: SparkSession, tables_dir: str, kinds=MODEL_ORDER) -> DataFrame:
    """Fit, evaluate and save each model kind; write and return the metrics table."""
    p = _Prepared(spark, tables_dir)
    rows = []
    try:
        for kind in kinds:
            model = _fit(kind, p)
            m = _evaluate(model, kind, p)
            bundle = ModelBundle(kind, model, p.classes, list(FEATURES), p.params, m,
                                 p.n_train, p.n_test)
            bundle.save(spark, model_dir(spark, tables_dir, kind))
            rows.append((kind, m["accuracy"], m["precision"], m["recall"], m["f1"],
                         p.n_train, p.n_test))
    finally:
        p.release()
    schema = ("model string, accuracy double, precision double, recall double, f1 double, "
              "n_train long, n_test long")
    out = spark.createDataFrame(rows, schema)
    path = dataset_dir(spark, tables_dir, "tables", "model_metrics_" + "_".join(kinds))
    return publish_table(out, path)


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_models(spark, tables_dir, ("logistic_regression",))


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_models(spark, tables_dir, ("random_forest",))


def train_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_models(spark, tables_dir, ("gradient_boosting",))


def train_kernel_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_models(spark, tables_dir, ("svm",))


def train_and_compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_models(spark, tables_dir, MODEL_ORDER)


# ---------------------------------------------------------------- monitoring

def feature_drift_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature of the valid requests of a week has moved from the training rows."""
    requests = validated(first_deliveries(read_table(spark, tables_dir, "scoring_requests")))
    names = F.array(*[F.lit(f) for f in FEATURES])
    values = requests.where("error_code = 'ok'").select(
        F.date_trunc("week", "received_at").cast("date").alias("week_start"),
        F.inline(F.arrays_zip(names.alias("feature"), F.col("features").alias("value"))))
    known = melt(training_rows(spark, tables_dir), ["row_id"]).select("feature", "value")
    return distribution_shift(values, known, "week_start").select(
        "week_start", "feature", F.col("n").alias("n_requests"), F.col("n_reference").alias("n_train"),
        F.col("mean").alias("week_mean"), F.col("reference_mean").alias("train_mean"), "shift")


# ---------------------------------------------------------------- serving

def load_serving_model(spark: SparkSession, tables_dir: str) -> ModelBundle:
    """The random forest saved for this input folder; raises if none is saved."""
    return ModelBundle.load(spark, model_dir(spark, tables_dir, SERVING_MODEL))


def evaluate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix of the saved forest over every training row."""
    bundle = load_serving_model(spark, tables_dir)
    rows = training_rows(spark, tables_dir)
    scored = bundle.score(rows, keep=["row_id", "label"])
    cells = metrics.cell_counts(scored.withColumn("m", F.lit(SERVING_MODEL)), "m", "label", "prediction")
    return metrics.confusion_matrix(cells).select("actual", "predicted", "count")


def model_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, features, classes, test accuracy and split sizes of the serving model."""
    b = load_serving_model(spark, tables_dir)
    return spark.createDataFrame(
        [(b.kind, len(b.features), b.features, b.classes, b.metrics.get("accuracy"),
          b.n_train, b.n_test)],
        "model_type string, n_features int, feature_names array<string>, classes array<string>, "
        "accuracy double, n_train long, n_test long")


def score_upload_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every data line of accepted uploads; write rejections and row counts."""
    bundle = load_serving_model(spark, tables_dir)
    lines = read_table(spark, tables_dir, "upload_lines")
    out = dataset_dir(spark, tables_dir, "tables")
    accepted = publish_table(
        validate_uploads(spark, tables_dir).where(F.col("status") == "accepted").select("upload_id", "n_rows"),
        f"{out}/uploads_accepted_rows")
    rows = data_rows(lines.join(accepted, "upload_id", "left_semi"))
    return bundle.score_arrays(rows, "features", keep=["upload_id", "row_index"])
