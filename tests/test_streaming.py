"""Streams resume from their checkpoint without losing or repeating rows."""

import datetime as dt
import os
import tempfile

from signalframe.streaming.requests import dedupe_requests, status_counts

SCHEMA = "request_id long, sent_at timestamp, received_at timestamp, client_ref string, body string"
# Made-up scoring requests for the test: bodies are short JSON objects.
BODY = '{"features": [' + ", ".join(["0.5"] * 19) + "]}"


def _t(h, m=0):
    return dt.datetime(2026, 1, 5, h, m)


def test_dedupe_stream_resumes_without_repeats(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(root, "requests")
    out = os.path.join(root, "out")
    first = [(1, _t(1), _t(1, 1), "gw-01", BODY), (2, None, _t(2), "gw-02", None),
             (1, _t(1), _t(1, 5), "gw-01", BODY)]
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(os.path.join(src, "part1"))
    r1 = {r["request_id"]: r["received_at"] for r in dedupe_requests(spark, src + "/*", out).collect()}
    assert r1 == {1: _t(1, 1), 2: _t(2)}
    # A second delivery of request 1 and a new request arrive later.
    spark.createDataFrame([(1, _t(1), _t(3), "gw-01", BODY), (3, _t(4), _t(4), "gw-03", "{}")],
                          SCHEMA).coalesce(1).write.parquet(os.path.join(src, "part2"))
    r2 = dedupe_requests(spark, src + "/*", out).collect()
    ids = sorted(r["request_id"] for r in r2)
    assert ids == [1, 2, 3]
    assert {r["request_id"]: r["received_at"] for r in r2}[1] == _t(1, 1)
    # Running again with nothing new changes nothing.
    assert sorted(r["request_id"] for r in dedupe_requests(spark, src + "/*", out).collect()) == ids


def test_status_counts_stream_matches_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(root, "requests")
    rows = [(1, None, _t(1, 10), "gw-01", BODY), (2, None, _t(1, 20), "gw-01", "{}"),
            (3, None, _t(2, 0), "gw-01", BODY), (3, None, _t(0, 59), "gw-01", BODY)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(src)
    got = {(r["client_ref"], r["window_start"]): (r["n_rows"], r["n_ok"], r["n_rejected"])
           for r in status_counts(spark, src, os.path.join(root, "out")).collect()}
    assert got == {("gw-01", _t(0)): (1, 1, 0), ("gw-01", _t(1)): (2, 1, 1), ("gw-01", _t(2)): (1, 1, 0)}


def test_earlier_delivery_in_a_later_batch_wins(spark, tmp_path):
    source, out = str(tmp_path / "requests"), str(tmp_path / "out")

    def deliver(*rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        return sorted((r.request_id, r.received_at) for r in dedupe_requests(spark, source, out).collect())

    written = lambda: spark.read.parquet(f"{out}/kept").count()
    deliver((1, None, _t(5), "gw-01", BODY), (2, None, _t(1), "gw-01", None))
    assert deliver((1, None, _t(3), "gw-01", BODY), (2, None, _t(1), "gw-01", None)) == [(1, _t(3)), (2, _t(1))]
    assert written() == 3  # the exact copy of request 2 was not emitted again
    assert deliver((1, None, _t(4), "gw-01", BODY), (3, None, _t(9), "gw-02", "{}")) == [
        (1, _t(3)), (2, _t(1)), (3, _t(9))]
    assert written() == 4


class FakeModel:
    """Stands in for a saved forest: predicts Ball where the first feature is above 0.5."""

    def score_arrays(self, df, array_col, keep):
        from pyspark.sql import functions as F
        p = F.when(F.col(array_col)[0] > 0.5, "Ball").otherwise("Normal")
        return df.select(*keep, p.alias("prediction"), F.lit(1.0).alias("confidence"),
                         F.create_map(p, F.lit(1.0)).alias("probabilities"))


# Made-up requests that the model above calls Ball.
BALL = BODY.replace("0.5", "0.9")


def test_scores_follow_the_earliest_delivery(spark, tmp_path):
    from signalframe.streaming.requests import score_requests

    source, out = str(tmp_path / "requests"), str(tmp_path / "out")
    for hour, body in ((5, BODY), (3, BALL), (4, "{}")):
        rows = [(1, None, _t(hour), "gw-01", body), (2, None, _t(1), "gw-01", "{}")]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        got = score_requests(spark, source, out, FakeModel()).collect()
        assert sorted((r.request_id, r.status, r.prediction) for r in got) == [
            (1, "success", "Normal" if hour == 5 else "Ball"), (2, "error", None)]


def test_live_accuracy_joins_streams_in_any_order(spark, tmp_path):
    from signalframe.streaming.live_accuracy import live_accuracy

    requests, outcomes, out = (str(tmp_path / name) for name in ("requests", "outcomes", "out"))
    week = lambda n: dt.datetime(2026, 1, 7 + 7 * n, 8)
    monday = lambda n: dt.date(2026, 1, 5 + 7 * n)

    def run(deliveries, found):
        for rows, schema, path in ((deliveries, SCHEMA, requests), (
                found, "request_id long, inspected_at timestamp, actual string", outcomes)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
        rows = live_accuracy(spark, requests, outcomes, out, FakeModel()).collect()
        return {r.week_start: tuple(r)[1:] for r in rows}

    # An outcome before its request, a request before its outcome, a rejected and an unknown one.
    assert run([(1, None, week(0), "g", BODY), (3, None, week(0), "g", "{}")],
               [(2, week(1), "Ball"), (3, week(1), "Ball"), (9, week(1), "Ball"), (1, week(1), None)]) == {
        monday(0): (1, 0, 0, None)}
    # After a restart the missing sides arrive, with repeated rows.
    assert run([(2, None, week(1), "g", BALL)] * 2, [(1, week(2), "Ball")] * 2) == {
        monday(0): (1, 1, 0, 0.0), monday(1): (1, 1, 1, 1.0)}
    # An earlier delivery moves request 2 to the week before.
    assert run([(2, None, week(0), "g", BALL), (1, None, week(2), "g", BALL)], []) == {
        monday(0): (2, 2, 1, 0.5)}
    assert run([], []) == {monday(0): (2, 2, 1, 0.5)}


def test_live_accuracy_keeps_its_state_without_python(spark, tmp_path, monkeypatch):
    from signalframe.streaming import live_accuracy as module

    plans, run = [], module.run_until_caught_up
    monkeypatch.setattr(module, "run_until_caught_up", lambda stream, *args, **kw: (
        plans.append(stream._jdf.queryExecution().analyzed().toString()), run(stream, *args, **kw)))
    requests, outcomes = str(tmp_path / "requests"), str(tmp_path / "outcomes")
    spark.createDataFrame([(1, None, dt.datetime(2026, 1, 7), "g", BALL)], SCHEMA).write.parquet(requests)
    spark.createDataFrame([(1, "Ball")], "request_id long, actual string").write.parquet(outcomes)
    rows = module.live_accuracy(spark, requests, outcomes, str(tmp_path / "out"), FakeModel()).collect()
    assert [tuple(r)[1:] for r in rows] == [(1, 1, 1, 1.0)]
    assert "Aggregate [request_id" in plans[0] and "WithState" not in plans[0]


def test_late_predictions_count_in_their_own_day(spark, tmp_path):
    from datetime import datetime
    from signalframe.streaming.predictions import accuracy_by_day

    log = "pred_id long, model_name string, scored_at timestamp, predicted string, actual string"
    source, out = str(tmp_path / "log"), str(tmp_path / "out")
    for pred_id, month in ((1, 3), (2, 1), (3, 1)):
        spark.createDataFrame([(pred_id, "m", datetime(2026, month, 10, 12), "a", "a")] * 2, log).coalesce(
            1).write.mode("append").parquet(source)
        days = accuracy_by_day(spark, source, out).collect()
    assert sorted((r.day.month, r.n_scored) for r in days) == [(1, 2), (3, 1)]


def test_sample_ingest_reports_all_uncatalogued_rows(spark, tmp_path):
    from signalframe.streaming.samples import ingest_samples

    recordings = spark.createDataFrame(
        [(1, "Normal_1.mat", ["X097"]), (2, "Normal_1.mat", ["X097"])],
        "file_id long, file_name string, var_names array<string>")
    rows = [("Normal_1.mat", "X097", 0, 1.0)] * 2 + [("unknown.mat", "X097", 0, 1.0)] * 3
    source, out = str(tmp_path / "samples"), str(tmp_path / "out")
    for _ in range(2):
        spark.createDataFrame(rows, "source_file string, var_name string, sample_idx long, value double"
                              ).coalesce(1).write.mode("append").parquet(source)
        ingested = ingest_samples(spark, source, recordings, out)
    assert ingested.count() == 1
    report = spark.read.parquet(f"{out}/uncatalogued/*")
    assert sum(r.n_rows for r in report.collect()) == 6
