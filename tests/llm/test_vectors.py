import numpy as np

from cumulus.llm import vectors


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, copies int")


def test_links_match_brute_force(spark):
    random = np.random.default_rng(7)
    centres = random.normal(size=(60, 16))
    data = np.concatenate([centres + random.normal(scale=s, size=centres.shape) for s in (0, 0.05, 0.15, 0.3)])
    data = np.concatenate([data, data[:5], 3 * data[5:9]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    groups = np.arange(len(data))
    for _ in data:
        groups = np.where(near, groups[None, :], len(data)).min(axis=1)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in vectors.near_duplicates(_vectors(spark, rows), tile=50).collect()}
    want = {i: (int(near[i].sum()) - 1, int(g), i == g) for i, g in enumerate(groups)}
    assert got == want | {1000 + i: (0, 1000 + i, True) for i in range(len(odd))}


def test_no_usable_vector(spark):
    assert vectors.near_duplicates(_vectors(spark, [(1, None, 1)])).collect() == [(1, 0, 1, True)]
    assert vectors.near_duplicates(_vectors(spark, [(1, None, 1)]).limit(0)).count() == 0
