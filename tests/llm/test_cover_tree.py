from itertools import product

import numpy as np
import pytest

from tillroll.llm import cover_tree


def test_pairs_equal_all_comparisons():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 16))
    vectors = np.concatenate([c + rng.normal(scale=0.02 + 0.2 * (k % 2), size=(20, 16)) for k, c in enumerate(centres)])
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    parts = list(cover_tree.similar_pairs(vectors[:200], vectors, 0.93))
    found = {(int(a), int(b)) for i, j, whole in parts for a, b in (product(i, j) if whole else zip(i, j))}
    assert any(whole for *_, whole in parts) and any(not whole for *_, whole in parts)
    assert found == {tuple(map(int, x)) for x in np.argwhere(vectors[:200] @ vectors.T >= 0.93)}


def test_close_copies_are_not_paired_one_by_one():
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.normal(size=64) + rng.normal(scale=0.12, size=(300, 64)), rng.normal(size=(700, 64))])
    vectors = rng.permutation(vectors / np.linalg.norm(vectors, axis=1)[:, None])
    for a, b in [(vectors[:500], vectors[500:]), (vectors, vectors)]:
        want = a @ b.T >= 0.93
        got, parts = np.zeros(want.shape, dtype=int), 0
        for i, j, whole in cover_tree.similar_pairs(a, b, 0.93):
            np.add.at(got, np.ix_(i, j) if whole else (i, j), 1)
            parts += 1
        assert (got == want).all() and want.sum() > 15_000
        assert parts < len(a)


def test_repeated_and_missing_keys(spark):
    near = [1.0, 0.0]
    rows = [(1, near, 1), (1, near, 1), (2, [1.0, 0.1], 1), (None, near, 1), (3, near, 2)]
    got = cover_tree.link_similar(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(key, got)) == [(-1, 0, -1, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True)]


@pytest.mark.parametrize("block", [2048, 40])
def test_links_and_components(spark, monkeypatch, block):
    monkeypatch.setattr(cover_tree, "BLOCK", block)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(scale=0.12, size=8)).tolist(), i % 3) for i in range(240)]
    rows += [(300 + i, rows[5][1], rows[5][2]) for i in range(4)]
    odd = [(400, None, 1), (401, [0.0] * 8, 1), (402, [1.0, None] * 4, 1), (403, [float("nan")] * 8, 1), (404, rows[5][1], None), (405, [], 1), (406, [1.0], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in cover_tree.link_similar(df).collect()}
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    least = ids.copy()
    while (next_ := np.array([least[x].min() for x in linked])).tolist() != least.tolist():
        least = next_
    want = {int(i): (int(x.sum()) - 1, int(c), bool(i == c)) for i, x, c in zip(ids, linked, least)}
    assert got == want | {r[0]: (0, r[0], True) for r in odd}
    assert cover_tree.link_similar(df.limit(0)).count() == 0
