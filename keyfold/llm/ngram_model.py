"""An interpolated modified Kneser-Ney model of any order, counted in Spark.

Training
1. Every task counts the words of its texts as 64-bit hashes. Counts meet by hash
   range, and each range is stored as a sorted array. A word's id is its place in them.
2. Every task counts runs of as many neighbouring ids as the order says. Runs meet by their last word but
   one; those of frequent words and contexts are dealt out further, in proportion to their count. Each share is a
   sorted array of 64-bit hashes of runs with their counts, and one of their contexts: how often each occurs, with how
   many different successors seen once, twice or more often.
3. Runs without their first word are counted and stored likewise, by how many different words they follow,
   and so on down to single words.

Scoring tasks map the arrays into memory and look up sorted blocks of runs.

Counts travel as packed arrays, not as a row for each word, and nothing of the
corpus is gathered in one place. A text is its words and one end marker; end markers are also
what comes before the first word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.llm.shared_files import map_array, write_array
from keyfold.llm.tables import ship_package, without
from keyfold.llm.words import END_OF_TEXT, hash_words, mix, slices
from keyfold.storage import fresh_folder

#: Training tokens for each range of words and each share of runs; bounds what a task holds.
WORD_TOKENS, RUN_TOKENS = 16_000_000, 1_000_000
#: Bytes of text that a task counts at once.
COUNTED_BYTES = 1 << 22
#: Different words that a task gathers before it passes on their counts.
GATHERED_WORDS = 2_000_000
#: A run is stored as a bucket, the first bits of its hash, and the 32 bits after these.
BUCKET_BITS = 12
#: Counts from here on don't fit into a byte.
OFTEN = 255
_PACKED = "part int, keys binary, counts binary"
_LEVELS = f"level int, {_PACKED}, n bigint"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end marker after each text, and the texts' offsets into them."""
    words = hash_words(texts)
    return (np.insert(words.hashes, words.offsets[1:], END_OF_TEXT),
            words.offsets + np.arange(len(words.offsets)))


def _part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The range of equal width that a hash lies in."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _sorted_parts(parts: np.ndarray) -> np.ndarray:
    """The places of part numbers in ascending order, equal ones as they come. Short numbers are sorted in linear time."""
    return np.argsort(parts.astype(np.min_scalar_type(parts.max(initial=0))), kind="stable")


def _by_part(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part number that occurs, and where."""
    order = _sorted_parts(parts)
    cuts = np.flatnonzero(np.diff(parts[order], prepend=-1))
    for first, last in zip(cuts, [*cuts[1:], len(order)]):
        yield int(parts[order[first]]), order[first:last]


def _different(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each different key, in the order of keys, and how often it occurs."""
    order = np.argsort(keys)
    found = keys[order]
    first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])[:len(found)])
    return order[first], np.diff(first, append=len(found))


def _coded_words(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes in order, and which of them each one is."""
    coded = pa.array(hashes).dictionary_encode()
    different = coded.dictionary.to_numpy()
    order = np.argsort(different)
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    return different[order], place[coded.indices.to_numpy()]


def _packed(part: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """A row for each part that occurs, with its keys and counts."""
    order = _sorted_parts(part)
    part, keys, counts = part[order], keys[order], counts[order]
    first = np.flatnonzero(np.diff(part, prepend=-1))
    ends = [*first[1:], len(part)]
    return pa.RecordBatch.from_arrays([
        pa.array(part[first], pa.int32()), pa.array([keys[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
        pa.array([counts[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())], names=["part", "keys", "counts"])


def _sorted_columns(length: int) -> list[int]:
    """Runs are sorted by their last word but one, as each part has few of these, then by the word before or after it."""
    return [length - 2, length - 3 if length > 2 else 1]


def _packed_runs(part: np.ndarray, runs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Runs are sorted and travel as differences, compressed, all first bytes before all second ones."""
    first, second = _sorted_columns(runs.shape[1])
    order = np.argsort((runs[:, first].astype(np.uint64) << np.uint64(32)) | runs[:, second])
    packed = _packed(part[order], runs[order], counts[order])
    keys = []
    for rows in packed.column("keys"):
        rows = np.frombuffer(rows.as_buffer(), np.uint32).reshape(-1, runs.shape[1]).copy()
        for column in (first, second):
            rows[1:, column] -= rows[:-1, column].copy()
        keys.append(zstandard.compress(rows.view(np.uint8).T.tobytes(), 1))
    return packed.set_column(1, "keys", pa.array(keys, pa.binary()))


def _unpacked_runs(packed: bytes, level: int) -> np.ndarray:
    runs = np.array(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4 * level, -1).T, order="C").view(np.uint32)
    for column in _sorted_columns(level):
        runs[:, column] = np.cumsum(runs[:, column], dtype=np.uint32)
    return runs


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts (rows) of equal keys; keys come out sorted."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first, axis=0) if len(keys) else counts


def _gathered(frame: pd.DataFrame, key: str, count: str, columns: int = 1) -> tuple[np.ndarray, np.ndarray]:
    counts = np.frombuffer(b"".join(frame["counts"]), count)
    return _added(np.frombuffer(b"".join(frame["keys"]), key), counts.reshape(-1, columns) if columns > 1 else counts)


@dataclass(frozen=True)
class Model:
    """Where the arrays lie, and the few totals that all words share."""

    folder: str
    firsts: tuple[int, ...]          # id of the first word in each range
    n_words: int                     # different words
    n_tokens: int
    shares: int
    order: int
    n_pairs: int = 0                 # different pairs of neighbours
    discounts: tuple[tuple[float, ...], ...] = ()  # for runs of 1, 2 and more words: what counts of 0, 1, 2 and more lose
    rest: float = 0.0                # the part of the mass that goes to all words alike

    def array(self, name: str, part: int) -> np.ndarray:
        return map_array(f"{self.folder}/{name}-{part}.npy")

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of sorted hashes; -1 and 0 for unknown words."""
        ids, counts = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        parts = _part_of(hashes, len(self.firsts))
        for part in np.unique(parts):
            here = slice(*np.searchsorted(parts, [part, part + 1]))
            known = self.array("words", part)
            if not len(known):
                continue
            at = np.minimum(np.searchsorted(known, hashes[here]), len(known) - 1)
            found = known[at] == hashes[here]
            ids[here] = np.where(found, at + self.firsts[part], -1)
            counts[here] = np.where(found, self.array("counts", part)[at], 0)
        return ids, counts

    def counts_of(self, ids: np.ndarray) -> np.ndarray:
        """How often each of some known words occurs."""
        flat = ids.ravel()
        out = np.zeros(len(flat), np.int64)
        for part, rows in _by_part(self.ranges_of(flat)):
            out[rows] = self.array("counts", part)[flat[rows] - self.firsts[part]]
        return out.reshape(ids.shape)

    def ranges_of(self, ids: np.ndarray) -> np.ndarray:
        """The range that each known word is in."""
        return np.searchsorted(np.array(self.firsts, ids.dtype), ids, "right") - 1

    @property
    def common_parts(self) -> int:
        """Parts that hold the contexts whose runs are in several shares; they are numbered after the shares."""
        return self.shares // 16 + 1

    def places(self, runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of runs and of their contexts, and where each is stored; `counts` has those of the runs' words."""
        context = np.zeros(len(runs), np.uint64)
        for i in range(runs.shape[1] - 1):
            context = mix(context * np.uint64(3) + runs[:, i] + np.uint64(1))
        run = mix(context * np.uint64(3) + runs[:, -1] + np.uint64(1))

        def spread(times: np.ndarray) -> np.ndarray:
            return (times * self.shares // max(1, self.n_tokens) + 1).astype(np.uint64)

        # a context is no more frequent than its rarest word
        own = spread(counts[:, :-1].min(axis=1))
        share = ((mix(runs[:, -2].astype(np.uint64)) >> np.uint64(1)) + context % spread(counts[:, -2]) + run % own) % np.uint64(self.shares)
        common = np.uint64(self.shares) + context % np.uint64(self.common_parts)
        return run, context, share.astype(np.int32), np.where(own > 1, common, share).astype(np.int32)

    def fetch(self, keys: np.ndarray, parts: np.ndarray, name: str, values: str, columns: tuple[int, ...] = ()) -> np.ndarray:
        """Stored values of keys, 0 for unknown ones."""
        out = np.zeros((len(keys), *columns), np.int64)
        # part, first bits of the key and place in one number: keys are looked up nearly in the order in which they are stored
        places, tops = len(keys).bit_length(), int(parts.max(initial=0)).bit_length()
        low = np.uint64((1 << places) - 1)
        order = np.sort((parts.astype(np.uint64) << np.uint64(64 - tops) if tops else np.uint64(0))
                        | (keys >> np.uint64(tops)) & ~low | np.arange(len(keys), dtype=np.uint64))
        order = (order & low).astype(np.int64)
        cuts = np.flatnonzero(np.diff(parts[order], prepend=-1))
        for first, last in zip(cuts, [*cuts[1:], len(order)]):
            rows = order[first:last]
            known, wanted = self.array(name, parts[rows[0]]), keys[rows]
            if len(known):
                if known.dtype == np.uint32:
                    at, wanted = _within_buckets(known, self.array(f"first_{name}", parts[rows[0]]), wanted), _stored_bits(wanted)
                else:
                    at = np.searchsorted(known, wanted)
                at = np.minimum(at, len(known) - 1)
                found = known[at] == wanted
                value = self.array(values, parts[rows[0]])[at[found]].astype(np.int64)
                if known.dtype == np.uint32 and (value == OFTEN).any():
                    places, counts = self.array(f"often_{values}", parts[rows[0]])
                    value[value == OFTEN] = counts[np.searchsorted(places, at[found][value == OFTEN])]
                out[rows[found]] = value
        return out


def _stored_bits(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(32 - BUCKET_BITS)).astype(np.uint32)


def _buckets(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _within_buckets(known: np.ndarray, firsts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key is in its bucket, or the next greater one: a binary search for all keys at once.

    A key that is greater than all of its bucket gets the first place of the next one, whose value differs but for one case in billions.
    """
    values, bucket = _stored_bits(keys), _buckets(keys)
    low, high = firsts[bucket].astype(np.int64), firsts[bucket + 1].astype(np.int64)
    while (low < high).any():
        middle = (low + high) // 2
        less = (known[np.minimum(middle, len(known) - 1)] < values) & (low < high)
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
    return low


def _write_runs(model: Model, level: int, part: int, keys: np.ndarray, times: np.ndarray) -> None:
    """Store sorted hashes of runs, and how often each occurs: in a byte, or beside them from OFTEN on."""
    write_array(f"{model.folder}/first_runs{level}-{part}.npy", np.searchsorted(_buckets(keys), np.arange((1 << BUCKET_BITS) + 1)).astype(np.uint32))
    write_array(f"{model.folder}/runs{level}-{part}.npy", _stored_bits(keys))
    write_array(f"{model.folder}/times{level}-{part}.npy", np.minimum(times, OFTEN).astype(np.uint8))
    often = np.flatnonzero(times >= OFTEN)
    write_array(f"{model.folder}/often_times{level}-{part}.npy", np.stack([often, times[often].astype(np.int64)]))


def _coded(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and counts of the different words, the run that ends in each token as places in them, and offsets."""
    hashes, offsets = tokens(texts)
    different, back = _coded_words(hashes)
    end = np.searchsorted(different, END_OF_TEXT)
    ids, counts = model.look_up(different)
    runs = np.full((len(back), model.order), end, np.int32, order="F")
    for i in range(model.order):
        column = runs[:, model.order - 1 - i]
        column[i:] = back[:len(back) - i]
        for j in range(i):  # the first words of a text have no others before them
            column[(offsets[:-1] + j)[offsets[:-1] + j < offsets[1:]]] = end
    return ids, counts, runs, offsets


def count_words(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        for a, b in slices(batch.column("text"), COUNTED_BYTES):
            different, back = _coded_words(tokens(batch.column("text").slice(a, b - a))[0])
            held.append((different, np.bincount(back)))
            if sum(len(keys) for keys, _ in held) > GATHERED_WORDS:
                held = [_added(*map(np.concatenate, zip(*held)))]
                if 2 * len(held[0][0]) > GATHERED_WORDS:
                    yield _packed(_part_of(held[0][0], parts), *held.pop())
    if held:
        keys, counts = _added(*map(np.concatenate, zip(*held)))
        yield _packed(_part_of(keys, parts), keys, counts)


def store_words(frame: pd.DataFrame, folder: str) -> pd.DataFrame:
    part = int(frame["part"].iloc[0])
    keys, counts = _gathered(frame, "u8", "i8")
    write_array(f"{folder}/words-{part}.npy", keys)
    write_array(f"{folder}/counts-{part}.npy", counts.astype(np.min_scalar_type(counts.max(initial=0))))
    return pd.DataFrame({"part": [part], "n": [len(keys)], "total": [int(counts.sum())]})


def count_runs(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column("text"), COUNTED_BYTES):
            ids, counts, runs, _ = _coded(model, batch.column("text").slice(a, b - a))
            keys, _, shares, _ = model.places(ids.astype(np.uint32)[runs], counts[runs])
            first, times = _different(keys)
            yield _packed_runs(shares[first], ids.astype(np.uint32)[runs[first]], times.astype(np.uint32))


def _rows(level: int, packed: pa.RecordBatch) -> pd.DataFrame:
    return packed.to_pandas().assign(level=level, n=0)


def _totals(level: int, part: int, numbers: list[int]) -> pd.DataFrame:
    """Numbers to be added up over the parts of a level, and which part they are from."""
    return pd.DataFrame({"level": 0, "part": [8 * level + i for i in range(len(numbers))],
                         "keys": [np.int32(part).tobytes(), *[b""] * (len(numbers) - 1)], "counts": b"", "n": numbers})


def store_level(frame: pd.DataFrame, model: Model) -> pd.DataFrame:
    """Store one part of a level, and give what it adds to others.

    Levels are the lengths of runs; negative ones have the contexts that several shares have runs of,
    and 0 has totals.
    """
    level, part = int(frame["level"].iloc[0]), int(frame["part"].iloc[0])
    if level == 0:
        out = [pd.DataFrame({"level": [0], "part": [part], "keys": [b"".join(frame["keys"])], "counts": [b""], "n": [int(frame["n"].sum())]})]
    elif level < 0:
        _store_contexts(model, -level, part, *_gathered(frame, "u8", "i8", 4))
        out = [_totals(-level, part, [0])]
    elif level == 1:
        ids, after = _gathered(frame, "u4", "u4")
        table = np.zeros([*model.firsts, model.n_words][part + 1] - model.firsts[part], np.int64)
        table[ids - model.firsts[part]] = after
        write_array(f"{model.folder}/after-{part}.npy", table.astype(np.min_scalar_type(table.max(initial=0))))
        out = [_totals(1, part, [0, *(int((after == i).sum()) for i in (1, 2, 3, 4)), int((after > 2).sum()), int(table.sum())])]
    else:
        out = _store_runs(frame, model, level, part)
    return pd.concat(out)[["level", "part", "keys", "counts", "n"]]


def _store_contexts(model: Model, level: int, part: int, keys: np.ndarray, followed: np.ndarray) -> None:
    """Contexts that occur once are left out: that they occur is known from the shorter runs."""
    keys, followed = keys[followed[:, 0] > 1], followed[followed[:, 0] > 1]
    write_array(f"{model.folder}/contexts{level}-{part}.npy", keys)
    write_array(f"{model.folder}/followed{level}-{part}.npy", followed.astype(np.min_scalar_type(followed.max(initial=0))))


def _store_runs(frame: pd.DataFrame, model: Model, level: int, part: int) -> list[pd.DataFrame]:
    runs, times = np.concatenate([_unpacked_runs(x, level) for x in frame["keys"]]), np.frombuffer(b"".join(frame["counts"]), "u4")
    keys, contexts, _, homes = model.places(runs, model.counts_of(runs))
    order = np.argsort(keys)
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    times, order = np.add.reduceat(times[order], first), order[first]
    _write_runs(model, level, part, keys[order], times)
    runs, contexts, common = runs[order], contexts[order], homes[order] >= model.shares
    followed = np.stack([times.astype(np.int64), times == 1, times == 2, times > 2], axis=1)
    _store_contexts(model, level, part, *_added(contexts[~common], followed[~common]))
    out = [_totals(level, part, [0, *(int((times == i).sum()) for i in (1, 2, 3, 4))])]
    if common.any():
        shared, sums = _added(contexts[common], followed[common])
        out.append(_rows(-level, _packed((shared % np.uint64(model.common_parts)).astype(np.int32) + model.shares, shared, sums)))
    shorter = runs[:, 1:]
    if level == 2:
        ids, after = np.unique(shorter, return_counts=True)
        return [*out, _rows(1, _packed(model.ranges_of(ids), ids, after.astype(np.uint32)))]
    keys, _, shares, _ = model.places(shorter, model.counts_of(shorter))
    first, after = _different(keys)
    return [*out, _rows(level - 1, _packed_runs(shares[first], shorter[first], after.astype(np.uint32)))]


def discounts(n: list[int]) -> tuple[float, ...]:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, from the numbers of things counted 1 to 4 times.

    Where too few things were counted to tell, absolute discounting by a half is used.
    """
    if min(n[:4]) <= 0:
        return 0.0, 0.5, 0.5, 0.5
    y = n[0] / (n[0] + 2 * n[1])
    found = [i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3)]
    return (0.0, *(d if 0 < d < i else 0.5 for i, d in enumerate(found, 1)))


def train(docs: DataFrame, text_column: str = "text", order: int = 3) -> Model:
    """Count whole texts (NULL: empty) and store the model in the session's shared folder.

    A word's probability depends on the order - 1 words before it.
    """
    if order < 2:
        raise ValueError("the order is 2 at least")
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    # most texts have words of about six bytes
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) + F.count("*")).first()[0] // 6 + 1
    folder = fresh_folder(spark, "ngrams")
    parts, shares = int(size // WORD_TOKENS + 1), int(size // RUN_TOKENS + 1)
    words = {r.part: r for r in texts.mapInArrow(lambda b: count_words(b, parts), _PACKED).groupBy("part").applyInPandas(
        lambda frame: store_words(frame, folder), "part int, n bigint, total bigint").collect()}
    if not words:
        return Model(folder, (), 0, 0, shares, order)
    for missing in set(range(parts)) - set(words):
        for name, kind in (("words", np.uint64), ("counts", np.int64)):
            write_array(f"{folder}/{name}-{missing}.npy", np.zeros(0, kind))
    sizes = [words[i].n if i in words else 0 for i in range(parts)]
    model = Model(folder, tuple(int(x) for x in np.cumsum([0, *sizes[:-1]])), sum(sizes),
                  sum(r.total for r in words.values()), shares, order)
    if model.n_words >= 1 << 32:
        raise ValueError("more different words than 32-bit ids")
    rows = texts.mapInArrow(lambda b: count_runs(b, model), _PACKED).select(
        F.lit(order).alias("level"), "part", "keys", "counts", F.lit(0).cast("bigint").alias("n"))
    for _ in range(order):
        rows = rows.groupBy("level", "part").applyInPandas(lambda frame: store_level(frame, model), _LEVELS)
    totals, present = Counter(), defaultdict(set)
    for r in rows.groupBy("part").agg(F.sum("n").alias("n"), F.collect_list("keys").alias("keys")).collect():
        totals[r.part] += r.n
        present[r.part // 8].update(np.frombuffer(b"".join(r.keys), np.int32).tolist())
    for level in range(2, order + 1):
        for missing in set(range(shares + model.common_parts)) - present[level]:
            _store_contexts(model, level, missing, np.zeros(0, np.uint64), np.zeros((0, 4), np.int64))
            if missing < shares:
                _write_runs(model, level, missing, np.zeros(0, np.uint64), np.zeros(0, np.int64))
    found = tuple(discounts([totals[8 * level + i] for i in (1, 2, 3, 4)]) for level in range(1, order + 1))
    rest = (found[0][1] * totals[9] + found[0][2] * totals[10] + found[0][3] * totals[13]) / totals[14]
    return replace(model, n_pairs=totals[14], discounts=found, rest=rest)


def _chances(model: Model, ids: np.ndarray, counts: np.ndarray, runs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The probability of each token after those before it."""
    after, known = np.zeros(len(ids), np.int64), np.flatnonzero(ids >= 0)
    for part, rows in _by_part(model.ranges_of(ids[known])):
        after[known[rows]] = model.array("after", part)[ids[known[rows]] - model.firsts[part]]
    off = np.array(model.discounts)
    chance = ((after - off[0][np.minimum(after, 3)]) / model.n_pairs + model.rest / (model.n_words + 1))[runs[:, -1]]
    codes = ids.astype(np.uint32)  # unknown words get the greatest number, which no word has
    for level in range(2, model.order + 1):
        last = runs[:, -level:]
        keys, contexts, shares, homes = model.places(codes[last], counts[last])
        times = model.fetch(keys, shares, f"runs{level}", f"times{level}")
        if level == 2:  # a context is a single word, so it is looked up once however often it occurs
            twice = np.repeat(np.arange(len(ids)), 2).reshape(-1, 2)
            _, contexts, _, homes = model.places(codes[twice], counts[twice])
            seen = counts > 0  # whether the context occurs
        followed = model.fetch(contexts, homes, f"contexts{level}", f"followed{level}", (4,))
        followed[seen & (followed[:, 0] == 0)] = 1, 1, 0, 0
        total, lost = np.maximum(followed[:, 0], 1), off[level - 1]
        left = np.where(followed[:, 0] > 0, (followed[:, 1] * lost[1] + followed[:, 2] * lost[2] + followed[:, 3] * lost[3]) / total, 1.0)
        if level == 2:
            total, left = total[runs[:, -2]], left[runs[:, -2]]
        chance = (times - lost[np.minimum(times, 3)]) / total + left * chance
        seen = np.concatenate([[True], times[:-1] > 0])
        seen[offsets[:-1]] = True
    return chance


def chances(model: Model, texts: pa.Array) -> list[np.ndarray]:
    """For every text the probabilities of its words and its end."""
    ids, counts, runs, offsets = _coded(model, texts)
    return np.split(_chances(model, ids, counts, runs, offsets), offsets[1:-1])


def score_texts(model: Model, texts: pa.Array) -> list[np.ndarray]:
    """For every text: n_tokens, n_known, base_score and score."""
    ids, counts, runs, offsets = _coded(model, texts)
    here = runs[:, -1]
    if not model.n_tokens:  # nothing was learned: the one unknown word is certain
        n = np.diff(offsets)
        return [n, n * 0, n * 0.0, n * 0.0]
    chance = _chances(model, ids, counts, runs, offsets)
    base = np.log10((counts + 0.1) / (model.n_tokens + 0.1 * (model.n_words + 1)))
    starts = offsets[:-1]
    return [np.diff(offsets), np.add.reduceat((counts > 0).astype(np.int64)[here], starts),
            np.add.reduceat(base[here], starts), np.add.reduceat(np.log10(chance), starts)]


def score_batch(batch: pa.RecordBatch, model: Model) -> Iterator[pa.RecordBatch]:
    for a, b in slices(batch.column("_text")):
        rows = batch.slice(a, b - a)
        values = score_texts(model, rows.column("_text"))
        kept = [n for n in batch.schema.names if n != "_text"]
        yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in kept), *map(pa.array, values)],
                                         names=[*kept, "n_tokens", "n_known", "base_score", "score"])


def score(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Add what the model says of each whole text.

    n_tokens counts words and the end, n_known those seen in training. score is
    the log10 probability of the text, base_score that by single words with 0.1 added to each count.
    Perplexity is 10 ** (-score / n_tokens). NULL text is empty. New columns replace others of their names.
    """
    ship_package(docs.sparkSession)
    added = T._parse_datatype_string("n_tokens bigint, n_known bigint, base_score double, score double")
    own = without(docs, set(added.names) - {text_column}).withColumn("_text", F.col(text_column).cast("string"))
    schema = T.StructType([*(f for f in own.schema if f.name != "_text"), *added])
    return own.mapInArrow(lambda batches: (out for b in batches for out in score_batch(b, model)), schema)
