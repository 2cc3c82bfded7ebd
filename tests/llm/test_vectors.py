"""Near-duplicate vectors against all pairs compared."""

import math

import numpy as np

from tessera.llm.embeddings import hadamard, near_duplicate_vectors, near_vectors


def brute(rows, threshold):
    sound = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    links = {i: {j for j, w in sound.items() if j != i and len(w) == len(v) and v @ w >= threshold} for i, v in sound.items()}
    least = {i: i for i, _ in rows}
    for _ in rows:
        for i, near in links.items():
            least[i] = min([least[i], *(least[j] for j in near)])
    return {i: (len(links.get(i, ())), least[i], least[i] == i) for i, _ in rows}


def test_links_components_and_odd_vectors(spark):
    rng, rows = np.random.default_rng(1), []
    for _ in range(30):
        centre = rng.normal(size=24)
        rows += [(centre + rng.normal(size=24) * spread).tolist() for spread in rng.uniform(0, 0.45, 12)]
    rows += [rows[0]] * 5 + [None, [], [0.0] * 24, [math.nan] * 24, [math.inf] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0], [-0.0] * 24]
    rows = list(enumerate(rows))
    frame = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, id int, n int").repartition(4)
    want = brute(rows, 0.9)
    for block in (2048, 20):
        got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(frame, bucket_rows=block, recall=0.999999).collect()}
        assert got == {i: w[:2] for i, w in want.items()}
    assert {r["vec_id"]: r["kept"] for r in near_duplicate_vectors(frame).collect()} == {i: w[2] for i, w in want.items()}
    assert near_vectors(frame.where("false")).count() == 0


def test_rotation_keeps_lengths():
    x = np.random.default_rng(2).normal(size=(5, 16))
    assert np.allclose(hadamard(hadamard(x)), x) and np.allclose(np.linalg.norm(hadamard(x), axis=1), np.linalg.norm(x, axis=1))
