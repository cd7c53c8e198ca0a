"""Exact k-means over integer vectors, with zone maps along a Hilbert curve.

Vectors are sorted along a Hilbert curve through the axes in which they vary most, and cut into
blocks with the least and greatest value of each axis. In every iteration a block's box tells which
centroids can be nearest to any of its vectors: one that is farther than another from every point of the box can't.
The block's vectors are compared with the rest only, exactly, in integers.

Blocks are written once. An iteration reads them and returns one sum for each centroid and axis, so
what reaches the driver depends on the number of centroids alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.tables import ship_package, stored

#: Axes of the curve, and bits for the place on each; together 64 at most.
CURVE_AXES, CURVE_BITS = 16, 4
#: Vectors in a block.
BLOCK = 256
#: Greater components are refused: with them distances may not fit into 64 bits.
GREATEST = 1 << 27


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of small non-negative integers along the Hilbert curve through their grid."""
    axes = cells.T.astype(np.int64)
    for q in range(bits - 1, 0, -1):
        low = (1 << q) - 1
        for x in axes:
            turned = ((x >> q) & 1).astype(bool)
            swap = np.where(turned, 0, (axes[0] ^ x) & low)
            axes[0] ^= np.where(turned, low, swap)
            x ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flips = np.zeros_like(axes[0])
    for q in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> q) & 1, (1 << q) - 1, 0)
    axes ^= flips
    index = np.zeros(axes.shape[1], np.uint64)
    for q in range(bits - 1, -1, -1):
        for x in axes:
            index = (index << np.uint64(1)) | ((x >> q) & 1).astype(np.uint64)
    return index


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, size)


def _place_batch(batch: pa.RecordBatch, axes: np.ndarray, middle: np.ndarray, width: float) -> pa.RecordBatch:
    values = _vectors(batch.column("vector"), len(middle))
    cells = np.floor((values[:, axes] - middle[axes]) / width * (1 << CURVE_BITS)) + (1 << CURVE_BITS - 1)
    index = hilbert_index(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
    packed = [row.tobytes() for row in values.astype(np.int32)]
    return pa.RecordBatch.from_arrays([batch.column("id"), pa.array((index >> np.uint64(1)).astype(np.int64)), pa.array(packed, pa.binary())],
                                      names=["id", "place", "vector"])


def _block_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row for each block: its ids, its vectors, and its box."""
    ids, vectors, low, high = [], [], [], []
    for a in range(0, batch.num_rows, BLOCK):
        packed = b"".join(batch.column("vector").slice(a, BLOCK).to_pylist())
        ids.append(batch.column("id").slice(a, BLOCK).to_pylist())
        values = np.frombuffer(packed, np.int32).reshape(len(ids[-1]), -1)
        vectors.append(packed)
        low.append(values.min(axis=0).tobytes())
        high.append(values.max(axis=0).tobytes())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.list_(batch.column("id").type)), *(pa.array(x, pa.binary()) for x in (vectors, low, high))],
                                      names=["ids", "vectors", "low", "high"])


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a point of the box."""
    farthest = (np.maximum(np.abs(centroids - low), np.abs(centroids - high)) ** 2).sum(axis=1)
    best = centroids[farthest.argmin()]
    # by how much a centroid is farther than the best one, at the point of the box where this is least
    apart = centroids - best
    excess = (centroids ** 2 - best ** 2 - 2 * np.where(apart > 0, high * apart, low * apart)).sum(axis=1)
    return np.flatnonzero(excess <= 0)


def nearest(blocks: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block its ids and vectors, and each vector's centroid and squared distance."""
    for ids, vectors, *box in zip(*(blocks.column(c).to_pylist() for c in ("ids", "vectors", "low", "high"))):
        low, high = (np.frombuffer(x, np.int32).astype(np.int64) for x in box)
        values = np.frombuffer(vectors, np.int32).astype(np.int64).reshape(len(ids), -1)
        near = candidates(low, high, centroids)
        distance = np.stack([((values - centroids[c]) ** 2).sum(axis=1) for c in near], axis=1)
        best = distance.argmin(axis=1)
        yield ids, values, near[best], distance[np.arange(len(ids)), best]


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number and sum of each centroid's vectors, axis by axis, over a whole partition."""
    count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    for batch in batches:
        for _, values, cluster, _ in nearest(batch, centroids):
            for c in np.unique(cluster):
                count[c] += (cluster == c).sum()
                total[c] += values[cluster == c].sum(axis=0)
    clusters, axes = np.indices(total.shape)
    columns = clusters, axes, np.broadcast_to(count[:, None], total.shape), total
    yield pa.RecordBatch.from_arrays([pa.array(x.reshape(-1)) for x in columns], names=["cluster", "axis", "n", "total"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kind = batch.column("ids").type.value_type
        for ids, _, cluster, distance in nearest(batch, centroids):
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["id", "cluster", "distance"])


def whole_numbers(vector: Column, size: int, scale: int) -> Column:
    """floor(scale * x) of each component; NULL for vectors of another size, or with components that are NULL, not finite or too great."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = (F.size(vector) == size) & F.forall(scaled, lambda x: F.coalesce(F.abs(x) <= GREATEST, F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda x: F.floor(x).cast("bigint")))


def k_means(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", size: int = 64, clusters: int = 8,
            rounds: int = 10, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Assign each vector to the nearest of `clusters` centroids after `rounds` iterations.

    Vectors are used as whole numbers, floor(scale * x). Those of another size than `size`, and those with components that are NULL, not
    finite or beyond GREATEST, are left out. The first centroids are the vectors whose ids have the smallest hashes with the seed; a
    NULL id counts as empty text. Fewer vectors than `clusters` make as many centroids. Ties go to the smaller
    number, means are rounded down, and a centroid without vectors stays. Repeated rows are vectors of their own.

    Returns id, cluster, distance (squared), cluster_inertia and inertia (distances summed over the cluster and over all) and centroid_sha256
    (of the centroid's components, joined by commas).
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kept = vectors.select(F.col(id_column).alias("id"), whole_numbers(F.col(vector_column), size, scale).alias("vector")).where("vector is not null")
    kind = kept.schema["id"].dataType.simpleString()

    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r.vector for r in kept.orderBy(hashed, "vector").limit(clusters).collect()], np.int64).reshape(-1, size)
    spread = kept.agg(*[f(F.col("vector")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    middle, deviation = np.array([x or 0.0 for x in spread]).reshape(2, size)
    axes = np.argsort(-deviation, kind="stable")[:CURVE_AXES]
    width = max(5 * deviation.max(), 1.0)
    placed = kept.mapInArrow(lambda batches: (_place_batch(b, axes, middle, width) for b in batches), f"id {kind}, place bigint, vector binary")
    # ids and vectors break ties, so that a common vector is spread over several tasks
    blocks = stored(placed.orderBy("place", "id", "vector").mapInArrow(
        lambda batches: (_block_batch(b) for b in batches if b.num_rows), f"ids array<{kind}>, vectors binary, low binary, high binary"), "blocks")

    for _ in range(rounds if len(centroids) else 0):
        sums = blocks.mapInArrow(lambda batches, now=centroids: _sums(batches, now), "cluster bigint, axis bigint, n bigint, total bigint")
        moved = centroids.copy()
        for r in sums.groupBy("cluster", "axis").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            if r.n:
                moved[r.cluster, r.axis] = r.total // r.n
        centroids = moved

    found = stored(blocks.mapInArrow(lambda batches: _assigned(batches, centroids), f"id {kind}, cluster int, distance bigint"), "clusters")
    inertia = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}

    def of_cluster(values: list, kind: str) -> Column:
        return F.element_at(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster") + 1)

    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return found.select(F.col("id").alias(id_column), "cluster", "distance",
                        of_cluster([inertia.get(i, 0) for i in range(len(digests))], "bigint").alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))
