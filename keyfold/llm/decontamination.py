"""Find benchmark passages in documents with one Aho-Corasick automaton.

Test questions and answers are normalised to words: A-Z folded, and every ASCII
character but letters and digits a separator. Each run of `window` words of an item is a
pattern. The automaton holds all of them as sequences of word numbers, which takes a
fraction of the memory of their characters, and reads each normalised text once. As
normalising replaces bytes one by one, every hit is mapped back to its
characters in the original text.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.llm.tables import as_text, ship_package, stored, without

#: Text of benchmark items that one automaton holds, which takes up to 200 times as much memory.
#: More items take another pass over the documents.
BLOCK_BYTES = 2 << 20

_FOLD = bytes(i + 32 if 65 <= i <= 90 else i if i >= 128 or chr(i).isalnum() else 32 for i in range(256))
_WORDS = re.compile(rb"[^ ]+")


class Matcher(NamedTuple):
    """An automaton whose values are pattern numbers, the number of each benchmark word (others
    count as 0), and for each pattern its word count and items.

    A word is two symbols, the digits of its number to the given base, as the automaton
    searches the symbols that may follow one by one.
    """

    machine: ahocorasick.Automaton
    numbers: dict[bytes, int]
    patterns: list[list[int]]
    base: int

    def symbols(self, words: list[bytes]) -> tuple[int, ...]:
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        return tuple(np.stack([numbers // self.base, numbers % self.base + self.base], axis=1).ravel().tolist())


_built: dict[str, Matcher] = {}


def normalised_words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def build_matcher(items: list[tuple[str, bytes]], window: int) -> Matcher:
    numbers: dict[bytes, int] = {}
    for _, text in items:
        for word in normalised_words(text):
            numbers.setdefault(word, len(numbers) + 1)
    machine, patterns = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE), []
    matcher = Matcher(machine, numbers, patterns, math.isqrt(len(numbers)) + 1)
    for number, (_, text) in enumerate(items):
        words = normalised_words(text)
        symbols = matcher.symbols(words)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            run = symbols[2 * i:2 * (i + window)]
            at = machine.get(run, -1)
            if at < 0:
                machine.add_word(run, len(patterns))
                patterns.append([len(run) // 2, number])
            elif patterns[at][-1] != number:
                patterns[at].append(number)
    machine.make_automaton()
    return matcher


def scan(text: bytes, matcher: Matcher, known: list[int]) -> tuple[int, list[int], set[int]]:
    """Word count, ranges of hit words (first, last, first, last, ...) and items found.

    `known` has ranges that earlier passes found.
    """
    words = normalised_words(text)
    items: set[int] = set()
    found = []
    if words and matcher.patterns:
        found = list(matcher.machine.iter(matcher.symbols(words)))
    if not found:
        return len(words), known, items
    hit = np.zeros(len(words) + 1, np.int64)
    for i in range(0, len(known), 2):
        hit[known[i]] += 1
        hit[known[i + 1] + 1] -= 1
    for last, pattern in found:
        length, *where = matcher.patterns[pattern]
        hit[last // 2 + 1 - length] += 1
        hit[last // 2 + 1] -= 1
        items.update(where)
    inside = np.concatenate([[0], np.cumsum(hit)[:-1] > 0, [0]]).astype(np.int8)
    turns = np.flatnonzero(np.diff(inside))
    turns[1::2] -= 1
    return len(words), turns.tolist(), items


def original_spans(text: bytes, ranges: list[int]) -> list[dict[str, int]]:
    """Character offsets in the original text of ranges of hit words."""
    if not ranges:
        return []
    places = [m.span() for m in _WORDS.finditer(text.translate(_FOLD))]
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [{"start": int(characters[places[a][0]]), "end": int(characters[places[b][1]])}
            for a, b in zip(ranges[::2], ranges[1::2])]


def scan_batch(batch: pa.RecordBatch, text_column: str, block: Broadcast, key: str, window: int, last: bool) -> pa.RecordBatch:
    if key not in _built:
        _built.clear()
        _built[key] = build_matcher(block.value, window)
    texts = pc.fill_null(batch.column(text_column), "").cast(pa.binary())
    counts, ranges, items, spans = [], [], [], []
    for text, known, had in zip(texts, batch.column("_ranges").to_pylist(), batch.column("items").to_pylist()):
        text = text.as_py()
        n, hit, found = scan(text, _built[key], known)
        counts.append(n)
        ranges.append(hit)
        items.append(sorted({*had, *(block.value[i][0] for i in found)}))
        spans.append(original_spans(text, hit) if last else [])
    kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    made = {"_ranges": pa.array(ranges, pa.list_(pa.int64())), "items": pa.array(items, pa.list_(pa.string())),
            "n_words": pa.array(counts, pa.int64()),
            "n_hit": pa.array([sum(r[1::2]) - sum(r[::2]) + len(r) // 2 for r in ranges], pa.int64()),
            "spans": pa.array(spans, kinds)}
    return pa.RecordBatch.from_arrays([made.get(n, batch.column(n) if n in batch.schema.names else None)
                                       for n in [*(c for c in batch.schema.names if c not in made), *made]],
                                      names=[*(c for c in batch.schema.names if c not in made), *made])


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[str, bytes]]]:
    """The items, some megabytes at a time."""
    block, size = [], 0
    for item, text in benchmark.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")),
                                       F.col(text_column).cast("string")).where(
            F.col(text_column).isNotNull()).toLocalIterator():
        block.append((item, text.encode()))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block or not size:
        yield block


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                        item_text_column: str = "text", window: int = 13) -> DataFrame:
    """Add what each document shares with the benchmark.

    New columns, which replace others of these names: n_words, n_hit (words inside
    any occurrence of a pattern), items (sorted ids found) and spans
    (start and end of each hit passage, in characters). An item with fewer than
    `window` words is one pattern, one without words none. NULL text has no
    words; a NULL item id counts as ''. Copies of an item are one item. With an empty benchmark
    nothing is hit.
    """
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    own = without(docs, {"n_words", "n_hit", "items", "spans", "_text", "_ranges"} - {text_column})
    own, text = as_text(own, text_column)
    found = own.withColumns({"_ranges": F.expr("cast(array() as array<bigint>)"),
                             "items": F.expr("cast(array() as array<string>)")})
    blocks = _blocks(benchmark, item_column, item_text_column)
    block = next(blocks)
    while block is not None:
        after, shared = next(blocks, None), context.broadcast(block)
        kept = [f for f in found.schema if f.name not in {"_ranges", "items", "n_words", "n_hit", "spans"}]
        schema = T.StructType([*kept, *T._parse_datatype_string(
            "_ranges array<bigint>, items array<string>, n_words bigint, n_hit bigint, "
            "spans array<struct<start: bigint, end: bigint>>").fields])

        def run(batches: Iterator[pa.RecordBatch], shared=shared, key=uuid.uuid4().hex, last=after is None):
            return (scan_batch(b, text, shared, key, window, last) for b in batches)

        found = found.mapInArrow(run, schema)
        if after is not None:
            found = stored(found, "decontamination")
        block = after
    return found.drop("_text", "_ranges")


def is_contaminated(n_hit="n_hit", n_words="n_words"):
    """A twentieth of the words or more are benchmark text."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
