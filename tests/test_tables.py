"""Published tables and the numbering of upload lines."""

import pandas as pd

from signalframe.operators import uploads
from signalframe.plans.requests import validate_uploads
from signalframe.sources.tables import current_table, publish_table, table_versions


def test_earlier_versions_stay_readable(spark, tmp_path):
    path = str(tmp_path / "t")
    first = publish_table(spark.range(3), path)
    second = publish_table(spark.range(5), path)
    assert first.count() == 3 and second.count() == current_table(spark, path).count() == 5
    # A job that stopped half-way has written files but not listed its version.
    spark.range(9).write.parquet(f"{path}/data/99999999999999999999-stopped")
    assert len(table_versions(spark, path)) == 2 and current_table(spark, path).count() == 5


def test_a_result_outlives_the_next_job(spark, data_dir):
    first = validate_uploads(spark, f"{data_dir}/odd")
    validate_uploads(spark, f"{data_dir}/odd")
    assert first.count() > 0


def test_upload_rows_are_numbered_across_blocks(spark, data_dir, monkeypatch):
    monkeypatch.setattr(uploads, "BLOCK_LINES", 7)
    lines = spark.read.parquet(f"{data_dir}/sf0.001/upload_lines.parquet")
    got = {(r.upload_id, r.row_index): str(r.features) for r in uploads.data_rows(lines).collect()}
    data = pd.read_parquet(f"{data_dir}/sf0.001/upload_lines.parquet").sort_values(["upload_id", "line_no"])
    data = data[(data.line_no > 0) & (data.line.str.strip() != "")]
    place = data.groupby("upload_id").cumcount()
    assert set(got) == set(zip(data.upload_id, place)) and len(got) == len(data)
    first = data[data.line_no == data.groupby("upload_id").line_no.transform("min")].iloc[0]
    assert got[first.upload_id, 0].count(",") == first.line.count(",")
