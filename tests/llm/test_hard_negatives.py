"""Hard negatives against a comparison of all rows; all vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives

COLUMNS = "vec_id bigint, embedding array<double>, label int, key string, rank string"


def all_compared(rows):
    rows = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label, *_ in rows]
    want = set()
    for a, v, label in rows:
        if a % 5:
            continue
        scored = sorted(((-int(v @ w), i, other) for i, w, other in rows if len(w) == len(v)), key=lambda x: x[:2])
        for p, positive, _ in [x for x in scored if x[2] == label and x[1] != a][:5]:
            fit = [(i, -s) for s, i, other in scored if other != label and 50 * -p <= 100 * -s <= 95 * -p]
            want |= {(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fit[:3], 1)}
    return want


@pytest.mark.parametrize(("rows", "anchors"), [(4096, 1024), (60, 7)])
def test_negatives_equal_those_of_all_comparisons(spark, monkeypatch, rows, anchors):
    monkeypatch.setattr(hard_negatives, "ROWS", rows)
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, 8))
    table = [(i, (centres[i % 9] + rng.normal(scale=0.4, size=8)).tolist(), i % 4, None, "x") for i in range(400)]
    table += [(500 + i, table[10][1], i % 3, None, "x") for i in range(40)]  # equal vectors, so equal scores
    table += [(600, [0.0] * 8, 1, None, "x"), (605, [1e4] * 8, 2, None, "x"), (610, [1.0, 2.0], 1, None, "x"), (611, [1.0, 1.5], 2, None, "x"), (612, [1.0, 2.5], 1, None, "x")]
    odd = [(700, None, 1, None, "x"), (705, table[0][1], None, None, "x"), (710, [1.0, None] * 4, 1, None, "x"), (715, [float("nan")] * 8, 1, None, "x"), (720, [], 1, None, "x")]
    df = spark.createDataFrame(table + odd + [(None, table[0][1], 1, None, "x")], COLUMNS)
    got = [tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") % 5 == 0).collect()]
    assert set(got) == all_compared(table) and len(got) == len(set(got)) > 100


def test_no_rows(spark):
    assert hard_negatives.mine(spark.createDataFrame([], COLUMNS), F.lit(True)).count() == 0


def test_bounds_hold_all_scores_and_leave_some_out():
    rng = np.random.default_rng(6)
    references = np.eye(4)
    angles = lambda v: np.arccos(np.clip(v / np.linalg.norm(v, axis=1)[:, None] @ references.T, -1, 1))
    rows = np.concatenate([rng.normal(size=4) * 50 + rng.normal(size=(8, 4)) for _ in range(40)])
    anchors = rng.normal(size=(30, 4)) * 70
    starts = np.arange(0, len(rows), 8)
    least, most = hard_negatives.score_bounds((np.linalg.norm(anchors, axis=1), angles(anchors)), (np.linalg.norm(rows, axis=1), angles(rows)), starts)
    scores = (anchors @ rows.T).reshape(30, 40, 8)
    assert (least <= scores.min(axis=2)).all() and (scores.max(axis=2) <= most).all()
    assert (most < 0).mean() > 0.1
