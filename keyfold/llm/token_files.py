"""Documents as token ids in a bit-packed file format, and back.

Ids take the fewest bits that hold the vocabulary. A file set is a Parquet table
with one row per block of whole documents:

    shard, block       place of the block in document order
    first_id, n_ids    index of its first id within the shard, and its number of ids
    width, ids         bits per id, and the ids packed from the lowest bit on
    docs               id and number of ids of each document in it, in order

numpy unpacks a block in one step, and readers find the block of any id by its
offset, so both full scans and random access read only what they use.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyfold.llm.tables import ship_package
from keyfold.llm.words import hash_words, slices

#: A block is full at this many ids; a longer document is a block of its own.
BLOCK_IDS = 1 << 18
#: Words whose ids a worker remembers.
KNOWN_WORDS = 500_000


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids of `width` bits each, one after another, from the lowest bit of the first byte on."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids[:, None].astype(np.uint32) >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8).reshape(-1), bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """The ids from `start` to `stop` of a packed block."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{width // 8}", stop - start, start * width // 8).astype("<u4")
    low = start * width // 8
    bits = np.unpackbits(np.frombuffer(packed, np.uint8, (stop * width + 7) // 8 - low, low), bitorder="little")
    bits = bits[start * width - 8 * low:][:(stop - start) * width].reshape(-1, width)
    return (bits.astype(np.uint32) << np.arange(width, dtype=np.uint32)).sum(axis=1).astype("<u4")


class Encoder:
    """Encodes columns of texts with a tokenizer of the tokenizers library.

    With `by_word` each different word is encoded once and its ids are reused.
    The ids are the same as for whole texts if the tokenizer drops white space
    and lower-cases. Texts that contain one of the tokenizer's special tokens, in any case, are
    encoded whole.
    """

    def __init__(self, path: str, by_word: bool):
        self.tokenizer, self.by_word = Tokenizer.from_file(path), by_word
        self.special = "|".join(re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values())
        self.width = max(1, int(self.tokenizer.get_vocab_size() - 1).bit_length())
        self.forget()

    def forget(self) -> None:
        self.words, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return (np.fromiter((i for x in found for i in x), np.uint32),
                np.fromiter((len(x) for x in found), np.int64, len(found)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each text has."""
        whole = np.full(len(texts), not self.by_word)
        if self.by_word and self.special:
            whole = np.asarray(pc.fill_null(pc.match_substring_regex(texts, self.special, ignore_case=True), False))
        cuts = [0, *(np.flatnonzero(np.diff(whole)) + 1).tolist(), len(texts)]
        parts = [self._encode([x or "" for x in texts[a:b].to_pylist()]) if whole[a] else self._encode_words(texts[a:b])
                 for a, b in zip(cuts[:-1], cuts[1:]) if a < b]
        return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, np.uint32), np.zeros(0, np.int64))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = hash_words(texts, split_last=",.")
        different, where, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.words) > KNOWN_WORDS:
            self.forget()
        new = ~np.isin(different, self.words, assume_unique=True)
        if new.any():
            data = words.data.tobytes()
            ids, count = self._encode([data[words.starts[i]:words.ends[i]].decode() for i in where[new]])
            every = np.concatenate([self.words, different[new]])
            order = np.argsort(every, kind="stable")
            first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
            self.words, self.first = every[order], first[order]
            self.count, self.ids = np.concatenate([self.count, count])[order], np.concatenate([self.ids, ids])
        at = np.searchsorted(self.words, different)[back]
        count = self.count[at]
        ends = np.concatenate([[0], np.cumsum(count)])
        places = np.repeat(self.first[at] - ends[:-1], count) + np.arange(ends[-1])
        return self.ids[places], np.diff(ends[words.offsets])


encoder = functools.lru_cache(2)(Encoder)


def encode_blocks(batches: Iterator[pa.RecordBatch], path: str, by_word: bool, end_id: int) -> Iterator[pa.RecordBatch]:
    """One row for each block of the partition's documents."""
    coder, shard = encoder(path, by_word), TaskContext.get().partitionId()
    width = max(coder.width, int(end_id).bit_length())
    block = first = 0
    held: list[np.ndarray] = []
    docs: list[tuple[object, int]] = []
    size = 0

    def full() -> pa.RecordBatch:
        names = ["shard", "block", "first_id", "n_ids", "width", "ids", "docs"]
        entries = pa.StructArray.from_arrays([pa.array([d for d, _ in docs], kind), pa.array([n for _, n in docs], pa.int64())],
                                             names=["id", "n_ids"])
        return pa.RecordBatch.from_arrays([
            pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([first]), pa.array([size]),
            pa.array([width], pa.int32()), pa.array([pack(np.concatenate(held), width)], pa.binary()),
            pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), entries)], names=names)

    for batch in batches:
        kind = batch.column("id").type
        for a, b in slices(batch.column("text"), 1 << 22):
            ids, count = coder.encode(batch.column("text").slice(a, b - a))
            at = 0
            for doc, n in zip(batch.column("id").slice(a, b - a).to_pylist(), count.tolist()):
                held += [ids[at:at + n], np.array([end_id], np.uint32)]
                docs.append((doc, n + 1))
                at, size = at + n, size + n + 1
                if size >= BLOCK_IDS:
                    yield full()
                    block, first, held, docs, size = block + 1, first + size, [], [], 0
    if docs:
        yield full()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text", by_word: bool = False) -> None:
    """Write the ids of whole texts to `path`, in ascending order of id, with `end_id` after each.

    NULL text is empty; NULL ids come first, and documents with equal ids are ordered by a hash of their text.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    (source.orderBy("id", F.xxhash64("text"))
     .mapInArrow(lambda batches: encode_blocks(batches, tokenizer, by_word, end_id),
                 "shard int, block int, first_id bigint, n_ids bigint, width int, ids binary, "
                 f"docs array<struct<id: {kind}, n_ids: bigint>>")
     .write.option("compression", "uncompressed").parquet(path))


def check_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for width, first, n_ids, packed, docs, shard in zip(*(batch.column(c).to_pylist() for c in (
            "width", "first_id", "n_ids", "ids", "docs", "shard"))):
        ids = unpack(packed, width, 0, n_ids)
        ends = np.cumsum([d["n_ids"] for d in docs]).tolist()
        starts = [0, *ends[:-1]]
        yield pa.RecordBatch.from_arrays([
            pa.array([d["id"] for d in docs], batch.column("docs").type.value_type.field("id").type),
            pa.array([shard] * len(docs), pa.int32()), pa.array([first + a for a in starts]),
            pa.array([b - a for a, b in zip(starts, ends)]),
            pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())],
            names=["id", "shard", "first_id", "n_tokens", "ids_crc32"])


def read_documents(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """What the files hold of each document: start (ids before it in all files), n_tokens, and
    ids_crc32 of its ids as little-endian unsigned 32-bit integers."""
    ship_package(spark)
    blocks = spark.read.parquet(path)
    kind = blocks.schema["docs"].dataType.elementType["id"].dataType.simpleString()
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each shard
    before = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    found = blocks.mapInArrow(lambda batches: (out for b in batches for out in check_batch(b)),
                              f"id {kind}, shard int, first_id bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(F.broadcast(before), "shard").select(
        F.col("id").alias(id_column), (F.col("before") + F.col("first_id")).alias("start"), "n_tokens", "ids_crc32")


def read_ids(spark: SparkSession, path: str, shard: int, start: int, stop: int) -> np.ndarray:
    """The ids from `start` to `stop` of a shard; reads only the blocks that hold them."""
    rows = (spark.read.parquet(path).where((F.col("shard") == shard) & (F.col("first_id") < stop)
                                           & (F.col("first_id") + F.col("n_ids") > start))
            .select("first_id", "n_ids", "width", "ids").orderBy("first_id").collect())
    parts = [unpack(r.ids, r.width, max(0, start - r.first_id), min(r.n_ids, stop - r.first_id)) for r in rows]
    return np.concatenate([np.zeros(0, "<u4"), *parts])
