import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalframe.config import FEATURES
from signalframe.models import  prepare
from pyspark.ml.feature import VectorAssembler


def _synthetic(spark, n=400, seed=1):
    # Made-up frames statistics: each class shifts the features by its own offset.
    rng = np.random.default_rng(seed)
    classes = ["Ball", "Inner_Race", "Normal", "Outer_Race"]
    rows = []
    for i in range(n):
        k = i % 4
        vals = rng.normal(loc=k * 1.5, scale=0.5, size=len(FEATURES))
        rows.append((i, *[float(v) for v in vals], classes[k]))
    schema = "row_id long, " + ", ".join(f"{f} double" for f in FEATURES) + ", label string"
    return spark.createDataFrame(rows, schema)


def test_split_quotas_exact_and_partition_independent(spark):
    df = _synthetic(spark, 403)
    a = {r["row_id"]: r["split"] for r in prepare.stratified_split(df).collect()}
    b = {r["row_id"]: r["split"] for r in prepare.stratified_split(df.repartition(7)).collect()}
    assert a == b and len(a) == 403
    quotas = {r["label"]: r["quota"] for r in prepare.class_quotas(df).collect()}
    assert sum(quotas.values()) == 81
    labels = {r["row_id"]: r["label"] for r in df.collect()}
    for c, q in quotas.items():
        assert sum(1 for k, s in a.items() if s == "test" and labels[k] == c) == q




def test_split_computes_its_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def noted(row_id):
        seen.add(1)
        return row_id

    df = _synthetic(spark, 100)
    assert prepare.stratified_split(df.withColumn("row_id", noted("row_id"))).count() == 100
    assert seen.value == 100


def test_scaler_example(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 10]], "x double")
    params = prepare.scaler_params(prepare.fit_scaler(df, ["x"]))
    assert params[0][1] == pytest.approx(4.0) and params[0][2] == pytest.approx(3.535534, abs=1e-6)
    got = [r["x"] for r in prepare.apply_scaler(df, params).collect()]
    assert got == pytest.approx([-0.848528, -0.565685, -0.282843, 1.697056], abs=1e-6)
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert prepare.scaler_params(prepare.fit_scaler(const, ["x"]))[0][2] == 1.0


def _vectors(df):
    va = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return va.transform(prepare.encode_labels(df, prepare.class_list(df))).select("row_id", "label_index", "features")
