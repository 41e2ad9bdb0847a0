"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

import os

import duckdb
import pandas as pd
import pytest

from signalframe.plans import feature_table, labels, predictions, requests

CASES = [
    ("map_label_codes", labels.map_label_codes, labels.MAP_LABEL_CODES_SQL),
    ("label_by_rules", labels.rule_labels, labels.LABEL_BY_RULES_SQL),
    ("normalize_labels", labels.normalized_labels, labels.NORMALIZE_LABELS_SQL),
    ("file_labels", labels.file_labels, labels.FILE_LABELS_SQL),
    ("accuracy_by_model", predictions.accuracy_by_model, predictions.ACCURACY_BY_MODEL_SQL),
    ("prediction_mix_by_model", predictions.prediction_mix_by_model, predictions.PREDICTION_MIX_BY_MODEL_SQL),
    ("label_domain", predictions.label_domain, predictions.LABEL_DOMAIN_SQL),
    ("confidence_calibration", predictions.confidence_calibration, predictions.CONFIDENCE_CALIBRATION_SQL),
    ("confusion_matrix_by_model", predictions.confusion_matrix_by_model,
     predictions.CONFUSION_MATRIX_BY_MODEL_SQL),
    ("weighted_metrics_by_model", predictions.weighted_metrics_by_model,
     predictions.WEIGHTED_METRICS_BY_MODEL_SQL),
    ("late_request_report", requests.late_request_report, requests.LATE_REQUEST_REPORT_SQL),
    ("catalog_file_types", requests.catalog_file_types, requests.CATALOG_FILE_TYPES_SQL),
    ("feature_cell_errors", feature_table.feature_cell_errors, feature_table.FEATURE_CELL_ERRORS_SQL),
    ("drop_incomplete_rows", feature_table.drop_incomplete_rows, feature_table.DROP_INCOMPLETE_ROWS_SQL),
]

TABLES = ("recordings", "signal_samples", "signal_frames", "feature_rows", "scoring_requests",
          "upload_lines", "prediction_log")


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c].round(6)
        elif pd.api.types.is_integer_dtype(out[c]):
            out[c] = out[c].astype("int64")
        elif pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype(str)
        else:
            out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else str(v))
    out = out.astype(object).where(out.notna(), None)
    return out.sort_values(list(out.columns), key=lambda s: s.map(lambda v: (v is None, str(v)))
                           ).reset_index(drop=True)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, name, job, sql):
    d = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want = con.execute(sql).df()
    got = job(spark, d).toPandas()
    assert list(got.columns) == list(want.columns)
    g, w = _normal(got), _normal(want)
    assert len(g) == len(w)
    pd.testing.assert_frame_equal(g, w, check_dtype=False)
