"""k-means over whole numbers against plain numpy, and the zone maps' candidates against all centroids."""

import hashlib
import math

import numpy as np
import pytest

from keyfold.llm import clustering, jobs


def plain_k_means(rows, k, rounds, size, scale=1024, seed=3):
    kept = [(i, [math.floor(x * scale) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) and abs(x * scale) <= 1 << 27 for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    values = np.array([v for _, v in kept], np.int64).reshape(-1, size)
    centroids = values[:k].copy()

    def assign():
        distance = ((values[:, None] - centroids[None]) ** 2).sum(axis=2)
        return distance.argmin(axis=1), distance.min(axis=1)

    for _ in range(rounds):
        own, _ = assign()
        for c in range(len(centroids)):
            if (own == c).any():
                centroids[c] = [int(t) // int((own == c).sum()) for t in values[own == c].sum(axis=0)]
    own, distance = assign()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return sorted((str(i), int(c), int(d), int(distance[own == c].sum()), int(distance.sum()), digests[c])
                  for (i, _), c, d in zip(kept, own, distance))


def result(found):
    return sorted((str(r[0]), *r[1:]) for r in found.collect())


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    middles = random.normal(size=(5, 6)) * 3
    out = [(i, (middles[i % 5] + random.normal(size=6) * 0.2).tolist()) for i in range(900)]
    out += [(1000 + i, [0.5] * 6) for i in range(300)]  # one common vector
    return out + [(7, out[7][1])] * 3 + [(None, [1.0] * 6), (None, [1.0] * 6), (2000, None), (2001, [1.0] * 5), (2002, [1.0] * 5 + [None]),
                                         (2003, [1.0] * 5 + [math.nan]), (2004, [math.inf] * 6), (2005, [1e30] * 6), (2006, [])]


def test_clusters_match_numpy(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id bigint, embedding array<double>, cluster string, vector int").repartition(6)
    assert result(clustering.k_means(table, size=6, clusters=7, rounds=5)) == plain_k_means(rows, 7, 5, 6)


def test_fewer_vectors_than_clusters_and_none(spark):
    few = [(1, [0.0, 1.0]), (2, [0.0, 1.0])]
    table = spark.createDataFrame(few, "vec_id int, embedding array<float>")
    assert result(clustering.k_means(table, size=2)) == plain_k_means(few, 8, 10, 2)
    assert clustering.k_means(table.limit(0), size=2).count() == 0
    assert clustering.k_means(table, size=3).count() == 0


def test_the_job_matches_numpy(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert result(jobs.vector_clusters(spark, odd_dir)) == plain_k_means(rows, 8, 10, 64)


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    index = clustering.hilbert_index(grid, 3)
    assert sorted(index.tolist()) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_leave_out_only_centroids_that_are_never_nearest():
    random = np.random.default_rng(1)
    left_out = 0
    for _ in range(200):
        low = random.integers(-50, 50, 4)
        high = low + random.integers(0, 30, 4)
        centroids = random.integers(-100, 100, (9, 4))
        points = random.integers(low, high + 1, (300, 4))
        near = clustering.candidates(low, high, centroids)
        best = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert set(best.tolist()) <= set(near.tolist())
        left_out += 9 - len(near)
    assert left_out > 200
