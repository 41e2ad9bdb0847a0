"""Jobs compared with plain pandas / NumPy recomputations over the dirty tables."""

import json
import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from signalframe.config import FEATURES
from signalframe.functions.requests import check_body
from signalframe.plans import feature_table, frames, requests, signals, streams

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def parse(cell):
    if cell is None:
        return None
    t = cell.strip()
    return float(t) if NUMBER.match(t) else None


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def typed_pdf(odd):
    raw = pd.read_parquet(os.path.join(odd, "feature_rows.parquet")).drop_duplicates("row_id")
    out = raw[["row_id"]].copy()
    for f in FEATURES:
        out[f] = raw[f].map(parse).astype(float)
    return out.set_index("row_id")


def test_describe_matches_pandas(spark, odd, typed_pdf):
    got = {r["feature"]: r for r in feature_table.describe_features(spark, odd).collect()}
    for f in FEATURES:
        s = typed_pdf[f].dropna()
        assert got[f]["count"] == len(s)
        assert got[f]["mean"] == pytest.approx(s.mean(), rel=1e-9)
        assert got[f]["std"] == pytest.approx(s.std(ddof=1), rel=1e-9)
        for q, k in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert got[f][k] == pytest.approx(s.quantile(q), rel=1e-9, abs=1e-12)


def test_outliers_and_histograms_match_numpy(spark, odd, typed_pdf):
    out = {r["feature"]: r for r in feature_table.iqr_outliers(spark, odd).collect()}
    hist = pd.DataFrame([r.asDict() for r in feature_table.feature_histograms(spark, odd).collect()])
    for f in FEATURES:
        s = typed_pdf[f].dropna().to_numpy()
        q1, q3 = np.percentile(s, 25), np.percentile(s, 75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert out[f]["n_outliers"] == int(((s < lo) | (s > hi)).sum())
        counts, _ = np.histogram(s, bins=30)
        h = hist[hist.feature == f].sort_values("bin")["count"].to_numpy()
        assert h.sum() == len(s)
        assert np.abs(h - counts).sum() <= 2  # values on an inner edge may fall either side


def test_signal_statistics_match_numpy(spark, odd):
    raw = pd.read_parquet(os.path.join(odd, "signal_samples.parquet"))
    raw = raw.drop_duplicates(["source_file", "var_name", "sample_idx"])
    got = {(r["source_file"], r["var_name"]): r for r in signals.signal_statistics(spark, odd).collect()}
    assert len(got) == raw.groupby(["source_file", "var_name"]).ngroups
    for (src, var), g in raw.groupby(["source_file", "var_name"]):
        x = g["value"].to_numpy(dtype=float)
        x = x[~np.isnan(x)]
        r = got[(src, var)]
        assert r["n"] == len(x)
        if len(x) == 0:
            continue
        assert r["median"] == pytest.approx(np.median(x), abs=1e-12)
        assert r["p25"] == pytest.approx(np.percentile(x, 25), abs=1e-12)
        assert r["std"] == pytest.approx(x.std(), rel=1e-9, abs=1e-12)
        assert r["rms"] == pytest.approx(math.sqrt((x * x).mean()), rel=1e-9)


def test_recording_report_matches_pandas(spark, odd):
    rec = pd.read_parquet(os.path.join(odd, "recordings.parquet"))
    smp = pd.read_parquet(os.path.join(odd, "signal_samples.parquet"))
    got = {r["file_id"]: r for r in signals.recording_ingest_report(spark, odd).collect()}
    assert len(got) == len(rec)
    for _, row in rec.iterrows():
        var = next((v for v in row["var_names"] if not v.startswith("__")), None)
        r = got[row["file_id"]]
        assert r["signal_var"] == var
        if var is None:
            assert r["status"] == "no_signal"
            continue
        s = smp[(smp.source_file == row["file_name"]) & (smp.var_name == var)]
        n = s["sample_idx"].nunique()
        miss = s[s["value"].isna()]["sample_idx"].nunique()
        assert (r["n_samples"], r["n_missing"], r["n_repeated"]) == (n, miss, len(s) - n)


def test_request_validation_and_first_delivery(spark, odd):
    req = pd.read_parquet(os.path.join(odd, "scoring_requests.parquet"))
    req["body_key"] = req["body"].map(lambda b: (b is not None, b or ""))
    first = req.sort_values(["received_at", "body_key"]).drop_duplicates("request_id")
    want = {r.request_id: check_body(r.body)[1] for r in first.itertuples()}
    got = {r["request_id"]: r["error_code"] for r in requests.validate_requests(spark, odd).collect()}
    assert got == want
    kept = {r["request_id"]: r["body"] for r in streams.dedupe_request_stream(spark, odd).collect()}
    assert kept == {r.request_id: r.body for r in first.itertuples()}


def test_upload_verdicts_match_python(spark, odd):
    lines = pd.read_parquet(os.path.join(odd, "upload_lines.parquet")).sort_values(["upload_id", "line_no"])

    def field_ok(f):
        t = f.strip()
        if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
            t = t[1:-1]
        return parse(t) is not None

    want = {}
    for uid, g in lines.groupby("upload_id"):
        texts = {int(n): (l[:-1] if l.endswith("\r") else l) for n, l in zip(g.line_no, g.line)}
        header = texts.get(0)
        n_cols = None if header is None else len(header.split(","))
        data = [t for n, t in sorted(texts.items()) if n > 0 and t.strip() != ""]
        bad = sum(1 for t in data if not (len(t.split(",")) == 19 and all(field_ok(x) for x in t.split(","))))
        status = "accepted" if n_cols == 19 and bad == 0 else "rejected"
        want[uid] = (n_cols, len(data), status)
    got = {r["upload_id"]: (r["n_columns"], r["n_rows"], r["status"])
           for r in requests.validate_uploads(spark, odd).collect()}
    assert got == want


def test_frame_quality_matches_python(spark, odd):
    fr = pd.read_parquet(os.path.join(odd, "signal_frames.parquet"))
    got = {r["source_npz"]: r for r in frames.frame_quality_report(spark, odd).collect()}
    for src, g in fr.groupby("source_npz"):
        unusable = sum(1 for f in g.frame if f is None or len(f) == 0 or any(len(r) == 0 for r in f)
                       or any(np.isnan(np.asarray(r, dtype=float)).any() for r in f))
        assert got[src]["n_frames"] == len(g)
        assert got[src]["n_unusable"] == unusable
