"""Near-duplicate documents: similarity sketches, banding and exact verification.

A document is the set of its word shingles. Documents whose sets have a
Jaccard similarity of at least the threshold are linked, and linked documents
form a group.

1. Equal sets are one node from here on, however many documents have them.
2. Each set gets a sketch by *fast similarity sketching* (Dahlgaard, Knudsen,
   Thorup, 2017): in round i every shingle falls into a random coordinate with
   the value i + a random fraction, and a coordinate keeps its least value.
   Later rounds only serve sets with empty coordinates, and after as many
   rounds as coordinates each round fills one given coordinate, so all are
   filled. Two sketches agree in a coordinate with a probability equal to the
   similarity, concentrated as if coordinates were independent.
3. Sketches are cut into bands; sets that share a band are candidates. With 40
   bands of 6 a pair at 0.8 is missed with a probability of about 5 in a million. Lower
   thresholds have shorter bands, and as many as that probability takes.
4. In each bucket all nodes are compared with the least and the greatest node on
   their full sets. A bucket that still holds several groups has its
   other nodes compared in blocks with the members of the largest one, and with
   one another. Pairs are never listed within a bucket, and blocks bound a task's
   memory, so large buckets cost neither rows nor links.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.components import connected_components
from keyfold.llm.tables import join_spread, ship_package, stored
from keyfold.llm.words import hash_words, mix, shingles, slices

#: Rows of a band at most, bands that shorter ones are preferred to, and the chance to miss a pair at the threshold.
ROWS, BANDS, MISSED = 6, 50, 5.3e-6
#: Hosts in a block, their shingles together, and guests that one copy of a block serves.
BLOCK, BLOCK_SHINGLES, GUESTS = 256, 4 << 20, 2048
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW40 = np.uint64((1 << 40) - 1)


def banding(percent: int) -> tuple[int, int]:
    """Bands and their rows for a threshold; from 80 on they are the same."""
    if not 1 <= percent <= 100:
        raise ValueError("percent is from 1 to 100")
    for rows in range(ROWS, 0, -1):
        bands = math.ceil(math.log(MISSED) / math.log1p(-(min(percent, 80) / 100) ** rows))
        if bands <= BANDS:
            break
    return bands, rows


def sketches(values: np.ndarray, owner: np.ndarray, sets: int, size: int) -> np.ndarray:
    """A sketch of `size` coordinates for each of `sets` sets; `values[i]` is in set `owner[i]`."""
    out = np.full((sets, size), _EMPTY, np.uint64)
    flat, open_sets = out.reshape(-1), np.flatnonzero(np.bincount(owner, minlength=sets))
    for i in range(2 * size):
        if not len(open_sets):
            break
        h = mix(values + np.uint64((i + 1) * 0xA0761D6478BD642F & (1 << 64) - 1))
        at = ((h >> np.uint64(40)) % np.uint64(size)).astype(np.int64) if i < size else i - size
        np.minimum.at(flat, owner * size + at, (np.uint64(i) << np.uint64(40)) | (h & _LOW40))
        still = (out[open_sets] == _EMPTY).any(axis=1)
        if not still.all():
            open_sets = open_sets[still]
            live = np.isin(owner, open_sets)
            values, owner = values[live], owner[live]
    return out


def _sets(texts: pa.Array, shingle: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of every text, some rows at a time."""
    for a, b in slices(texts):
        values, offsets = shingles(hash_words(texts[a:b]), shingle)
        yield a, [np.unique(values[x:y]) for x, y in zip(offsets[:-1], offsets[1:])]


def _digest(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()


def describe_batch(batch: pa.RecordBatch, shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Set size, digest and band keys of every text."""
    count, length = banding(percent)
    keys = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0xE7037ED1A0B428DB)
    for at, sets in _sets(batch.column("text"), shingle):
        sizes = np.array([len(s) for s in sets], np.int64)
        # a set that one more shingle makes too different is similar only to equal ones
        large = (sizes > 0) & (100 * sizes >= percent * (sizes + 1))
        banded = np.flatnonzero(large)
        bands = np.zeros((0, count), np.uint64)
        if len(banded):
            chosen = [sets[i] for i in banded]
            coordinates = sketches(np.concatenate(chosen), np.repeat(np.arange(len(chosen)), sizes[banded]),
                                   len(chosen), count * length).reshape(len(chosen), count, length)
            bands = np.broadcast_to(keys, (len(chosen), count)).copy()
            for r in range(length):
                bands = mix(bands * np.uint64(3) + coordinates[:, :, r])
        ends = np.zeros(len(sets) + 1, np.int32)
        ends[1:] = np.cumsum(large * count)
        rows = batch.slice(at, len(sets))
        yield pa.RecordBatch.from_arrays([
            rows.column("id"), rows.column("text_key"), pa.array(sizes),
            pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1).view(np.int64)))],
            names=["id", "text_key", "n_shingles", "node", "bands"])


def pack_batch(batch: pa.RecordBatch, shingle: int) -> Iterator[pa.RecordBatch]:
    for at, sets in _sets(batch.column("text"), shingle):
        yield pa.RecordBatch.from_arrays([batch.column("node").slice(at, len(sets)),
                                          pa.array([s.tobytes() for s in sets], pa.binary()),
                                          pa.array([len(s) for s in sets], pa.int64())],
                                         names=["node", "members", "n_members"])


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare guests with the hosts of their block; rows come sorted, a block's hosts first.

    Emits the links that join what this block hasn't joined yet, so that there are
    fewer of them than nodes.
    """
    block, hosts, arrays, parent = None, [], [], {}
    index = owner = sizes = None

    def root(x: bytes) -> bytes:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for batch in batches:
        found: list[tuple[bytes, bytes]] = []
        for group, part, guest, node, members in zip(*(batch.column(c).to_pylist() for c in (
                "task", "part", "guest", "node")), batch.column("members")):
            if (group, part) != block:
                block, hosts, arrays, parent, index = (group, part), [], [], {}, None
            values = np.frombuffer(members.as_buffer(), np.uint64)
            if not guest:
                if not hosts or hosts[-1] != node:
                    hosts.append(node)
                    arrays.append(values.copy())
                continue
            if not hosts:
                continue
            if index is None:
                sizes = np.array([len(x) for x in arrays])
                index, owner = np.concatenate(arrays), np.repeat(np.arange(len(arrays)), sizes)
                if len(arrays) > 1:
                    order = np.argsort(index, kind="stable")
                    index, owner = index[order], owner[order]
                arrays = []
            low = np.searchsorted(index, values, "left")
            count = np.searchsorted(index, values, "right") - low
            hits = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            shared = np.bincount(owner[hits], minlength=len(hosts))
            for i in np.flatnonzero(100 * shared >= percent * (sizes + len(values) - shared)):
                if hosts[i] != node and root(hosts[i]) != root(node):
                    parent[root(hosts[i])] = root(node)
                    found.append((node, hosts[i]))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.binary()) for i in (0, 1)], names=["a", "b"])


def compare(tasks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the guests and the hosts of each task, on full sets.

    `tasks` has the columns task, node and guest. Hosts are dealt into blocks by number and
    size, and guests into shares, and each block meets each share.
    """
    hosts = tasks.where("not guest").join(sets.select("node", "n_members"), "node").groupBy("task").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_members") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    counts = hosts.join(tasks.where("guest").groupBy("task").agg(F.ceil(F.count("*") / GUESTS).cast("int").alias("shares")), "task")
    own = F.xxhash64("node", F.lit(7))
    dealt = (tasks.join(counts, "task")
             .withColumn("other", F.explode(F.expr("sequence(0, if(guest, blocks, shares) - 1)")))
             .select("task", "guest", "node",
                     F.when(F.col("guest"), F.col("other") * F.col("shares") + F.pmod(own, F.col("shares")))
                     .otherwise(F.pmod(own, F.col("blocks")) * F.col("shares") + F.col("other")).cast("long").alias("part")))
    rows = (dealt.join(sets.drop("n_members"), "node").repartition("task", "part")
            .sortWithinPartitions("task", "part", "guest", "node"))
    return rows.mapInArrow(lambda batches: _links(batches, percent), "a binary, b binary")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents with similar word shingles.

    Returns one row for each document: id, text_key (xxhash64 of the text),
    n_shingles, component_id (the smallest id in the group), kept (whether
    the document has that id) and chosen (whether it also has the smallest text_key of
    those with that id, so that one text is chosen in each group whatever its ids). Words end at ASCII white space, A-Z count as a-z. A text with
    fewer words than a shingle is one shingle; one without words, or NULL, is a group of its own.
    NULL ids count as larger than others; a group of NULL ids alone has a NULL component_id and is kept.
    Repeated rows are copies like any other. An empty table gives no rows.
    """
    banding(percent)  # refuses a wrong threshold before any work
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).withColumn(
        "text_key", F.xxhash64("text"))
    kind = source.schema["id"].dataType.simpleString()
    described = stored(source.mapInArrow(
        lambda batches: (out for b in batches for out in describe_batch(b, shingle, percent)),
        f"id {kind}, text_key bigint, n_shingles bigint, node binary, bands array<bigint>"), "sketches")

    # copies of a set have equal bands: from here on there is one row for each set
    nodes = stored(described.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("first"),
        F.count("*").alias("n"), F.first("bands").alias("bands")), "nodes")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"),
                                         F.approx_count_distinct("node", 0.2).alias("many")).where("low <> high")
    bucketed = stored(banded.join(buckets, "band").select("band", "node", "low", "high", "many").distinct(), "buckets")

    wanted = bucketed.select("node").distinct().join(nodes, "node").select("node", "first.id", "first.text_key")
    wanted = wanted.select("node", F.col("text_key").alias("key"), F.col("id").alias("own"))
    sets = stored(source.join(wanted, (F.col("text_key") == F.col("key")) & F.col("id").eqNullSafe(F.col("own")))
                  .select("node", "text")
                  .mapInArrow(lambda batches: (out for b in batches for out in pack_batch(b, shingle)),
                              "node binary, members binary, n_members bigint"), "sets")

    stars = bucketed.select(F.explode(F.array("low", "high")).alias("hub"), "node").where("hub <> node").distinct()
    tasks = stars.select(F.col("hub").alias("task"), "node", F.lit(True).alias("guest")).union(
        stars.select("hub", "hub", F.lit(False)).distinct())
    links = stored(compare(tasks, sets, percent), "links")
    groups = connected_components(links)

    more = stored(compare(_unsettled(bucketed, groups), sets, percent), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    # each group's least document is found on one row for each set, then handed on to all documents with that set
    linked = stored(groups.join(nodes.select("node", "first"), "node"), "linked")
    least = stored(linked.groupBy("root").agg(F.min("first").alias("least"), F.count("*").alias("n")), "least")
    named = join_spread(linked.select("node", "root"), least, "root").select("node", "least")
    table = stored(nodes.select("node", "n", "first").join(named, "node", "left").select(
        "node", "n", F.coalesce("least", "first").alias("least")), "groups")
    alone = F.col("node").isNull()
    return join_spread(described.drop("bands"), table, "node").select(
        F.col("id").alias(id_column), "text_key", "n_shingles",
        F.when(alone, F.col("id")).otherwise(F.col("least.id")).alias("component_id"),
        (alone | F.col("id").eqNullSafe(F.col("least.id")) & (F.col("text_key") == F.col("least.text_key"))).alias("chosen")).withColumn(
        "kept", F.col(id_column).eqNullSafe(F.col("component_id")))


def _unsettled(bucketed: DataFrame, groups: DataFrame) -> DataFrame:
    """Comparisons that remain in buckets with more than three nodes and several groups.

    Nodes outside a bucket's largest group are guests of all members of that group.
    They are also compared with one another; buckets with the same such nodes are
    taken once. Where each node is in a group of its own, no group is set apart.
    """
    # least and greatest node have met all others, so three nodes are settled
    placed = bucketed.join(groups, "node", "left").select("band", "node", "low", "high", F.coalesce("root", "node").alias("root"))
    largest = placed.groupBy("band", "root").count().groupBy("band").agg(
        F.max(F.struct("count", "root")).alias("top"), F.sum("count").alias("all")).where("all > 3 and top.count < all")
    rest = placed.join(largest, "band").where("root <> top.root or top.count = 1")
    guests = rest.where("top.count > 1").select(F.col("top.root").alias("task"), "node", F.lit(True).alias("guest")).distinct()
    hosts = guests.select("task").distinct().join(
        groups, F.col("task") == F.col("root")).select("task", "node", F.lit(False))
    own = F.xxhash64("node").cast("decimal(38,0)")
    alike = rest.where("node <> low and node <> high").groupBy("band").agg(
        F.count("*").alias("n"), F.sum(own).alias("s"), F.min("root").alias("r"), F.max("root").alias("t")).where("r <> t").groupBy(
        "n", "s").agg(F.min("band").alias("band"))
    others = rest.where("node <> low and node <> high").join(alike, "band").select(
        F.col("band").cast("string").cast("binary").alias("task"), "node")
    return (guests.union(hosts).union(others.select("task", "node", F.lit(True)))
            .union(others.select("task", "node", F.lit(False))))
