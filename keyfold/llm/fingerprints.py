"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits. Bit i is set if more than half of the hashes of its
word shingles have it set, so similar documents have fingerprints that differ in few bits.

1. Equal fingerprints are one node from here on, however many documents have them.
2. A fingerprint is cut into 32 segments, and the numbers of bits set in them make a vector. Fingerprints are
   at least as far apart in bits as their vectors are in Manhattan distance. So those within 4 bits have vectors within 4,
   which differ in at most 4 of 8 groups of segments.
3. Hence the join goes by grid cells: each choice of 4 groups is a grid, the counts in these groups
   are a cell, and each vector is in one cell of all 70 grids. Fingerprints that share a cell are compared exactly.
4. A cell that many fingerprints share is not compared pair by pair. Its fingerprints go to all values that differ
   from them in at most 2 bits. Two fingerprints reach a common value exactly if they are within 4
   bits, so each one is linked with the least that reached the same value. At most 2,081 can.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.components import connected_components
from keyfold.llm.tables import ship_package, stored

#: Fingerprints are linked if they differ in so many bits at most.
DISTANCE = 4
#: Cells with more fingerprints are resolved by the values around these.
CROWDED = 64
#: Bytes of a text that are hashed at once.
PIECE_BYTES = 1 << 20
SEED = 42

_FOLD = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's shingles, repeats included; 0 without words."""
    counts, total, words, at = np.zeros(64, np.int64), 0, [], 0

    def add(shingles: list[bytes]) -> None:
        nonlocal total
        if shingles:
            hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
            counts[:] += np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
            total += len(shingles)

    while at < len(text):
        space = _SPACE.search(text, at + PIECE_BYTES)
        to = space.end() if space else len(text)
        # the last words of a piece begin shingles that end in the next one
        words = words[max(0, len(words) - shingle + 1):] + text[at:to].translate(_FOLD).split()
        add(list(map(b" ".join, zip(*(words[i:] for i in range(shingle))))))
        at = to
    if not total and words:
        add([b" ".join(words)])
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big", signed=True)


def _fingerprint_batch(batch: pa.RecordBatch, shingle: int) -> pa.RecordBatch:
    found = [fingerprint((text.as_py() or "").encode(), shingle) for text in batch.column("text")]
    return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], names=["id", "node"])


def segment_counts(node: Column) -> Column:
    """Bits set in each of the 32 segments, as 32 numbers of two bits."""
    one = node.bitwiseXOR(F.shiftrightunsigned(node, 1)).bitwiseAND(F.lit(0x5555555555555555))
    both = node.bitwiseAND(F.shiftleft(node, 1)).bitwiseAND(F.lit(-0x5555555555555556))  # every second bit
    return one.bitwiseOR(both)


def cells(node: Column) -> Column:
    """The cell of a fingerprint in each grid. Different cells may rarely get the same number; links are checked exactly."""
    counts = segment_counts(node)
    groups = combinations(range(8), 8 - DISTANCE)
    masks = [int.from_bytes(bytes(255 * (i in chosen) for i in range(8)), "big", signed=True) for chosen in groups]
    return F.array(*[F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)])


def close_fingerprints(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints within DISTANCE bits of one another; `nodes` has each once, as node."""
    placed = nodes.select("node", F.explode(cells(F.col("node"))).alias("cell"))
    shared = placed.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(placed.join(shared.hint("merge"), "cell"), "cells")

    few, other = met.where(F.col("n") <= CROWDED), met.where(F.col("n") <= CROWDED).select("cell", F.col("node").alias("b"))
    near = F.bit_count(F.col("node").bitwiseXOR(F.col("b"))) <= DISTANCE
    pairs = few.join(other.hint("merge"), "cell").where((F.col("node") < F.col("b")) & near).select(F.col("node").alias("a"), "b")

    # every way to change one bit (i = j) or two, and none
    bits = F.explode(F.expr("transform(sequence(0, 63), i -> shiftleft(1L, i))"))
    one = met.where(F.col("n") > CROWDED).select("node").distinct().withColumn("_i", bits)
    two = one.withColumn("_j", bits).where(F.col("_i") <= F.col("_j"))
    around = two.select("node", F.col("node").bitwiseXOR(F.col("_i").bitwiseOR(F.col("_j"))).alias("value")).union(
        one.select("node", "node").distinct())
    least = F.min("node").over(Window.partitionBy("value"))
    return pairs.union(around.select("node", least.alias("b")).where("node <> b")).distinct()


def fingerprint_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row for each document: id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    id in its group. Words end at ASCII white space, and A-Z count as a-z. A text with fewer words than a shingle
    is one shingle. Texts without words, NULL too, have the fingerprint zero and are linked like any other. NULL ids are never the
    smallest; a group that has no others has a NULL component_id. Repeated rows are documents of their own.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    found = stored(source.mapInArrow(lambda batches: (_fingerprint_batch(b, shingle) for b in batches), f"id {kind}, node bigint"),
                   "fingerprints")
    nodes = stored(found.groupBy("node").agg(F.min("id").alias("id")), "fingerprints")
    groups = connected_components(close_fingerprints(nodes.select("node")))
    linked = nodes.join(groups.hint("merge"), "node")
    least = linked.groupBy("root").agg(F.min("id").alias("least"))
    moved = linked.join(least.hint("merge"), "root").select("node", "least")
    # stored, so that the join below can split the documents of a common fingerprint
    first = stored(nodes.join(moved.hint("merge"), "node", "left").select("node", F.coalesce("least", "id").alias("component_id")), "fingerprints")
    return found.join(first, "node").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")
