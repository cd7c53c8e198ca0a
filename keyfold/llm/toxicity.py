"""Toxic spans from a linear-chain conditional random field.

The field gives each word one of two states, clean or toxic. A word's evidence
is itself and its first four, five and six bytes, so that inflected forms of an
insult count too; neighbouring states influence each other. Forward-backward
marginals give the probability that a word is toxic. Those of the words with evidence add up to
a document score, the probability that any of them is, and point out the offending characters. (Words
without evidence are left out, else the length of a clean text would count against it.)

Labels mark documents, not words. Words to learn from are labelled first: in
toxic documents, those with word forms that toxic documents have far more often than clean ones.
Clean documents may quote an insult or be labelled wrongly: the field's weights settle mixed evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.llm.tables import as_text, ship_package, without
from keyfold.llm.words import PUNCTUATION, Words, hash_words, mix, shingles, slices

#: The model is fitted to so many toxic and clean documents at most, and to so many characters of each.
FIT_TOXIC, FIT_CLEAN, FIT_CHARACTERS = 2_000, 3_000, 50_000
PREFIXES = (4, 5, 6)
STEPS = 60
#: How many times as often toxic documents have a word form to learn from as clean ones.
APART = 5
#: Words looked up at once, so that memory is held for the results alone.
_ROWS = 1 << 16


@dataclass(frozen=True)
class Model:
    features: np.ndarray  # uint64, sorted
    weights: np.ndarray   # evidence of each for the toxic state
    moves: np.ndarray     # 2 x 2, from one word's state to the next one's; from clean to clean is 0


def word_features(words: Words) -> np.ndarray:
    """For each word its hash and those of its beginnings; 0 where it is shorter."""
    out = [words.hashes]
    data = np.concatenate([words.data, np.zeros(8, np.uint8)])
    data[(data >= 65) & (data <= 90)] += 32
    value = np.zeros(len(words.starts), np.uint64)
    for i in range(max(PREFIXES)):
        value |= data[words.starts + i].astype(np.uint64) << np.uint64(8 * i)
        if i + 1 in PREFIXES:
            out.append(np.where(words.ends - words.starts > i, mix(value + np.uint64(i << 56)), np.uint64(0)))
    return np.stack(out, axis=1)


def find(features: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places of features in the sorted `known`; len(known) for others."""
    out = np.full(features.shape, len(known), np.int32)
    for a in range(0, len(features) if len(known) else 0, _ROWS):
        at = np.minimum(np.searchsorted(known, features[a:a + _ROWS]), len(known) - 1)
        out[a:a + _ROWS] = np.where(known[at] == features[a:a + _ROWS], at, len(known))
    return out


class Chains:
    """Chains of words of which few have evidence, as those few and the gaps between them.

    A run of words without evidence is a power of one 2 x 2 matrix, found from its
    eigenvalues, so the work follows the number of words with evidence. Nothing is approximated.
    """

    def __init__(self, telling: np.ndarray, offsets: np.ndarray):
        self.places = np.flatnonzero(telling)
        self.ends = np.searchsorted(self.places, offsets)
        count = np.diff(self.ends)
        self.chain = np.repeat(np.arange(len(count)), count)
        before = np.concatenate([[-1], self.places[:-1]])[:len(self.places)]
        self.gaps = self.places - np.maximum(before, offsets[self.chain] - 1) - 1
        last = np.where(count > 0, self.places[self.ends[1:] - 1] if len(self.places) else -1, offsets[:-1] - 1)
        self.rest = offsets[1:] - last - 1
        order = np.argsort(-count, kind="stable")
        self.steps = [order[:n] for n in np.searchsorted(-count[order], -np.arange(count.max(initial=0)), "left")]

    def messages(self, evidence: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probability that a whole chain is clean, and that of the toxic state for each word with evidence."""
        step = np.exp(moves)
        half, root = (step[0, 0] + step[1, 1]) / 2, np.sqrt((step[0, 0] - step[1, 1]) ** 2 / 4 + step[0, 1] * step[1, 0])
        most, least = half + root, half - root
        lasting, fading = (step - least * np.eye(2)) / (2 * root), (most * np.eye(2) - step) / (2 * root)

        def run(length: np.ndarray) -> np.ndarray:
            return lasting + (np.sign(least) ** length * np.abs(least / most) ** length)[:, None, None] * fading

        toxic = np.exp(np.clip(evidence, -50, 50))
        gaps, rest = run(self.gaps), run(self.rest)
        forward, backward = np.zeros((len(toxic), 2)), np.zeros((len(toxic), 2))
        size = np.log(most) * (np.bincount(self.chain, self.gaps, len(self.rest)) + self.rest)
        message = np.tile([1.0, 0.0], (len(self.rest), 1))
        for k, rows in enumerate(self.steps):
            at = self.ends[rows] + k
            m = (message[rows][:, :, None] * gaps[at]).sum(axis=1) @ step
            m[:, 1] *= toxic[at]
            total = m.sum(axis=1)
            size[rows] += np.log(total)
            forward[at] = message[rows] = m / total[:, None]
        size += np.log((message[:, :, None] * rest).sum(axis=(1, 2)))
        message = rest.sum(axis=2)
        for k, rows in reversed(list(enumerate(self.steps))):
            at = self.ends[rows] + k
            backward[at] = message[rows]
            m = message[rows] * np.stack([np.ones(len(at)), toxic[at]], axis=1) @ step.T
            m = (gaps[at] * m[:, None, :]).sum(axis=2)
            message[rows] = m / m.sum(axis=1, keepdims=True)
        both = forward * backward
        return -size, both[:, 1] / both.sum(axis=1)


def _document_counts(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different features, and how many documents have each."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, docs)]), return_counts=True)


def telling_features(features: np.ndarray, offsets: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Features that toxic documents have several times as often as clean ones, in more documents than chance would give.

    Toxic documents with such a feature are then set aside. The others are fewer, so that a
    rare insult stands out among them; this goes on until nothing new is found.
    """
    docs = [np.unique(features[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    ill, well = [d[d != 0] for d, t in zip(docs, toxic) if t], [d for d, t in zip(docs, toxic) if not t]
    known, times = _document_counts(ill)
    limit = np.log(max(1, len(known)) / 0.01)
    known, times = known[times >= 3], times[times >= 3]
    ids, in_clean = _document_counts([d[find(d, known) < len(known)] for d in well])
    clean = np.zeros(len(known), np.int64)
    clean[np.searchsorted(known, ids)] = in_clean
    # one more document, spread like the sample, keeps the rates of rare features from being 0
    share = len(ill) / max(1, len(docs))
    apart = (times + share) * len(well) >= APART * (clean + 1 - share) * len(ill)
    known, clean = known[apart], clean[apart]
    told, left = np.zeros(len(known), bool), [np.searchsorted(known, d[find(d, known) < len(known)]) for d in ill]
    while left:
        share = min(0.9, len(left) / (len(left) + len(well)))
        times = np.bincount(np.concatenate(left), minlength=len(known))
        both = np.maximum(times + clean, 1)
        # Chernoff's bound of the chance that so many of the documents with a feature are toxic
        surprise = times * np.log(np.maximum(times, 1) / both / share) + clean * np.log(np.maximum(clean, 1) / both / (1 - share))
        new = ~told & (times >= 3) & (times > share * both) & (surprise >= limit)
        if not new.any():
            break
        told |= new
        left = [d for d in left if not told[d].any()]
    return known[told]


def _different(words: Words) -> np.ndarray:
    """Texts with words, without near copies: equal least shingle hashes tell those."""
    values, offsets = shingles(words, 4)
    rows = np.flatnonzero(np.diff(offsets))
    for seed in (1, 2, 3) if len(rows) else ():
        least = np.minimum.reduceat(mix(values + np.uint64(seed)), offsets[:-1][np.diff(offsets) > 0])
        first = np.sort(np.unique(least, return_index=True)[1])
        keep = first if seed == 1 else np.intersect1d(keep, first)
    return rows[keep] if len(rows) else rows


def fit_texts(texts: list[str], toxic: np.ndarray) -> Model:
    """Label the words of labelled texts and fit the field to them by gradient ascent."""
    rows = _different(hash_words(pa.array(texts, pa.string()), breaks=PUNCTUATION)) if texts else np.zeros(0, int)
    toxic = toxic[rows]
    words = hash_words(pa.array([texts[i] for i in rows], pa.string()), breaks=PUNCTUATION)
    features = word_features(words)
    offending = telling_features(features, words.offsets, toxic)
    doc = np.repeat(np.arange(len(toxic)), np.diff(words.offsets))
    label = (find(features, offending) < len(offending)).any(axis=1) & toxic[doc] if len(offending) else np.zeros(len(doc), bool)
    known = np.unique(features[label])
    known = known[known != 0]
    if not len(known):
        return Model(known, np.zeros(0), np.array([[0.0, -20.0], [0.0, -20.0]]))
    at = find(features, known)
    telling = (at < len(known)).any(axis=1)
    chains, at, state = Chains(telling, words.offsets), at[telling], label[telling].astype(np.int64)
    before = np.concatenate([[0], label[:-1]]).astype(np.int64)
    before[words.offsets[:-1][np.diff(words.offsets) > 0]] = 0
    seen = np.bincount(before * 2 + label, minlength=4).reshape(2, 2)
    weights, moves = np.zeros(len(known)), np.array([[0.0, -4.0], [0.0, -4.0]])
    speed, speed_moves = np.full(len(known), 1e-9), np.full((2, 2), 1e-9)

    def likelihood(moves: np.ndarray) -> float:
        return (seen * moves).sum() + chains.messages(np.append(weights, 0.0)[at].sum(axis=1), moves)[0].sum()

    for _ in range(STEPS):
        chance = chains.messages(np.append(weights, 0.0)[at].sum(axis=1), moves)[1]
        slope = np.bincount(at.reshape(-1), np.repeat(state - chance, at.shape[1]), len(known) + 1)[:-1] - 0.01 * weights
        slope_moves = np.zeros((2, 2))
        for i, j in ((0, 1), (1, 0), (1, 1)):  # from clean to clean is the measure of the others
            shift = np.zeros((2, 2))
            shift[i, j] = 1e-4
            slope_moves[i, j] = (likelihood(moves + shift) - likelihood(moves - shift)) / 2e-4 - 0.1 * moves[i, j]
        speed += slope ** 2
        speed_moves += slope_moves ** 2
        weights += slope / np.sqrt(speed)
        moves += slope_moves / np.sqrt(speed_moves)
    return Model(known, weights, moves)


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic") -> Model:
    """Fit a model to a bounded sample of labelled documents, drawn by a hash of their ids.

    The sample is FIT_TOXIC and FIT_CLEAN documents. Of longer texts than FIT_CHARACTERS it has one piece of that length, from any place in
    the text. A document counts as toxic if any of its labels says so; NULL labels and ids are left out.
    """
    ship_package(docs.sparkSession)
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).groupBy(id_column).agg(
        F.max(F.col(label_column).cast("int")).alias("_toxic"))
    drawn = [known.where(f"_toxic {test}").orderBy(F.xxhash64(id_column)).limit(most)
             for test, most in (("= 1", FIT_TOXIC), ("<> 1", FIT_CLEAN))]
    text = F.col(text_column).cast("string")
    piece = F.pmod(F.xxhash64(id_column), F.ceil(F.length(text) / FIT_CHARACTERS)) * FIT_CHARACTERS + 1
    sample = docs.select(F.col(id_column).alias("_id"), F.when(F.length(text) <= FIT_CHARACTERS, text).otherwise(
        F.substring(text, piece.cast("int"), F.lit(FIT_CHARACTERS))).alias("text")).join(
        F.broadcast(drawn[0].union(drawn[1])), F.col("_id") == F.col(id_column)).dropDuplicates([id_column])
    # one task fits the model: the limits above bound what it holds
    found = sample.select(F.xxhash64(id_column).alias("place"), "text", (F.col("_toxic") == 1).alias("toxic")).repartition(1).mapInArrow(
        _fit, "features binary, weights binary, moves binary").first()
    if found is None:  # no partition at all, as there is no labelled text
        return fit_texts([], np.zeros(0, bool))
    return Model(np.frombuffer(found[0], np.uint64), np.frombuffer(found[1]), np.frombuffer(found[2]).reshape(2, 2))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("place", "text", "toxic")))), key=lambda r: r[:2])
    model = fit_texts([r[1] for r in rows], np.array([r[2] for r in rows], bool))
    yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (model.features, model.weights, model.moves)],
                                     names=["features", "weights", "moves"])


def _spans(words: Words, row: int, toxic: np.ndarray, start: int) -> list[dict[str, int]]:
    """Characters of a row's toxic words; neighbouring words are one span."""
    places = np.flatnonzero(toxic[words.offsets[row]:words.offsets[row + 1]]) + words.offsets[row]
    if not len(places):
        return []
    runs = np.split(places, np.flatnonzero(np.diff(places) > 1) + 1)
    text = words.data[start:words.ends[places[-1]]]
    characters = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
    return [{"start": int(characters[words.starts[r[0]] - start]), "end": int(characters[words.ends[r[-1]] - start])}
            for r in runs]


def score_batch(batch: pa.RecordBatch, model: Model, text: str) -> Iterator[pa.RecordBatch]:
    weights = np.append(model.weights, 0.0)
    for a, b in slices(batch.column(text)):
        rows = batch.slice(a, b - a)
        words = hash_words(rows.column(text), breaks=PUNCTUATION)
        at = find(word_features(words), model.features)
        telling = (at < len(model.features)).any(axis=1)
        chains = Chains(telling, words.offsets)
        chance = chains.messages(weights[at[telling]].sum(axis=1), model.moves)[1]
        clean = np.bincount(chains.chain, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(rows))
        score = np.clip(-np.expm1(clean), 0, 1) + 0.0
        toxic = np.zeros(len(telling), bool)
        toxic[chains.places[chance >= 0.5]] = True
        any_toxic = np.diff(np.concatenate([[0], np.cumsum(toxic)])[words.offsets]) > 0
        lengths = np.concatenate([[0], np.cumsum([len((x.as_py() or "").encode()) for x in rows.column(text)])]) \
            if any_toxic.any() else np.zeros(len(rows) + 1, int)
        spans = [_spans(words, i, toxic, lengths[i]) if found else [] for i, found in enumerate(any_toxic)]
        kept = [n for n in batch.schema.names if n != "_text"]
        yield pa.RecordBatch.from_arrays(
            [*(rows.column(n) for n in kept), pa.array(score),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            names=[*kept, "toxicity", "toxic_spans"])


def find_toxic_text(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Add toxicity (0 to 1) and toxic_spans (start and end, in characters) of each whole text.

    Text without words, or NULL, has the score 0. New columns replace others of their names.
    """
    ship_package(docs.sparkSession)
    added = T._parse_datatype_string("toxicity double, toxic_spans array<struct<start: bigint, end: bigint>>")
    own, text = as_text(without(docs, set(added.names) - {text_column}), text_column)
    schema = T.StructType([*(f for f in own.schema if f.name != "_text"), *added])
    return own.mapInArrow(lambda batches: (out for b in batches for out in score_batch(b, model, text)), schema)
