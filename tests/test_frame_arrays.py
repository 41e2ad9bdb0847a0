from signalframe.operators.frames import array_catalog, frame_arrays

NAN = float("nan")
# Made up for the test, with deliberately damaged frames.
FRAMES = [
    ("a", 0, None, "x"), ("a", 1, [], "x"), ("a", 2, [[1.0, 2.0], [3.0]], None), ("a", 3, [[1.0], None], "x"),
    ("a", 7, [[5.0, 6.0], [7.0, NAN]], "y"), ("a", 5, [[1.0, 2.0], [3.0, None]], "z"), ("a", 6, [[4.0, 4.0]], "x"),
    ("b", 0, [None, [1.0]], "x"),
]
SCHEMA = "source_npz string, frame_idx long, frame array<array<double>>, label_original string"


def test_every_frame_keeps_its_index_and_label(spark):
    rows = frame_arrays(spark.createDataFrame(FRAMES, SCHEMA)).collect()
    assert [(r.source_npz, r.frame_idx, r.label_original) for r in rows] == [(a, i, k) for a, i, _, k in FRAMES]
    assert [r.error for r in rows] == [
        "null frame", "empty frame", "ragged frame", "ragged frame", None, None, None, "ragged frame"]


def test_catalog_covers_every_frame(spark):
    rows = array_catalog(spark.createDataFrame(FRAMES, SCHEMA)).collect()
    data = {(r.source_npz, r.error, *r.shape[1:]): r for r in rows if r.key == "data"}
    assert {k: (r.shape[0], r.n_values) for k, r in data.items()} == {
        ("a", "null frame", None, None): (1, 0), ("a", "empty frame", None, None): (1, 0),
        ("a", "ragged frame", None, None): (2, 4), ("b", "ragged frame", None, None): (1, 1),
        ("a", None, 2, 2): (2, 8), ("a", None, 1, 2): (1, 2)}
    full = data["a", None, 2, 2]
    assert (full.min, full.max, full.mean, full.preview) == (1, 7, 4, [1, 2])
    assert abs(full.std ** 2 - 14 / 3) < 1e-9
    assert {r.source_npz: r.shape for r in rows if r.key == "labels"} == {"a": [7], "b": [1]}
