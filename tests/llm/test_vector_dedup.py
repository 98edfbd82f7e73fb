"""Near-duplicate vectors against all cosines."""

import numpy as np

from pluvio.llm import vector_dedup


def brute_force(rows, least=0.9):
    unit = []
    for _, v in rows:
        ok = v and all(x is not None and np.isfinite(x) for x in v) and any(v)
        unit.append(np.array(v, dtype=np.float64) / np.linalg.norm(v) if ok else None)
    n = len(rows)
    linked = np.zeros((n, n), dtype=bool)
    for i in range(n):
        for j in range(i):
            if unit[i] is not None and unit[j] is not None and len(unit[i]) == len(unit[j]):
                linked[i, j] = linked[j, i] = unit[i] @ unit[j] >= least
    ids = np.array([i for i, _ in rows])
    component = ids.copy()
    while True:
        new = np.array([min([component[i], *component[linked[i]]]) for i in range(n)])
        if (new == component).all():
            return {int(i): (int(c), int(k)) for i, c, k in zip(ids, linked.sum(1), component)}
        component = new


def test_vectors_without_an_id_link_nothing(spark):
    rows = [(None, [1.0, 0.0]), (None, None), (1, [1.0, 0.0]), (2, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_dedup.near_duplicate_vectors(df).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, 0, True), (0, 0, 0, True), (1, 1, 1, True), (2, 1, 1, False)
    ]


def test_links_and_components(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 16)
    r = np.random.default_rng(4)
    rows = []
    for size in (1, 2, 5, 60):
        for _ in range(8):
            base = r.standard_normal(32)
            rows += [base + 0.2 * r.standard_normal(32) for _ in range(size)]
    rows += [rows[5]] * 40 + [rows[9] * 3.0, -rows[9]]
    rows = [v.astype(np.float32).tolist() for v in rows]
    bad = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] + [1.0] * 31]
    rows = [(i * 2, v) for i, v in enumerate(bad + rows + [[1.0, 2.0], [1.0, 2.1]])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    expected = brute_force(rows)
    found = {x.vec_id: (x.n_links, x.component_id) for x in vector_dedup.near_duplicate_vectors(df).collect()}
    assert found.keys() == expected.keys()
    links = sum(n for n, _ in expected.values())
    assert all(found[i][0] <= expected[i][0] for i in found)
    assert sum(n for n, _ in found.values()) >= 0.99 * links
    assert sum(found[i][1] == expected[i][1] for i in found) >= 0.99 * len(found)
    assert vector_dedup.near_duplicate_vectors(df.limit(0)).collect() == []


def test_pairs_at_the_threshold_meet_in_a_table():
    r = np.random.default_rng(5)
    a, b = r.standard_normal((2, 20_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(1 - 0.9**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    assert (vector_dedup._buckets(a) == vector_dedup._buckets(b)).any(axis=1).mean() > 0.998
