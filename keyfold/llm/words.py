"""Words of whole Arrow text columns as flat arrays of 64-bit hashes.

Tasks that count or compare words need an identity per word, not its
characters. `hash_words` finds the words of every text in a column and hashes
them with a few numpy passes over the raw UTF-8 bytes, so cost follows the
bytes and no Python object is made per word. The hash is a polynomial over a
random value per byte, modulo 2^64, then mixed; it depends on the word alone,
so hashes from different tasks and runs agree.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed in one numpy pass; bounds the temporary arrays, not the texts.
SPAN_BYTES = 1 << 18

#: Word hashes of the markers that pad a text.
END_OF_TEXT = np.uint64(0x9E3779B97F4A7C15)

_ASCII_SPACE = np.zeros(256, bool)
_ASCII_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Marks every ASCII byte but letters and digits.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:128] = [not chr(i).isalnum() for i in range(128)]
_ALNUM = ~PUNCTUATION
_ALNUM[128:] = False


class Words(NamedTuple):
    hashes: np.ndarray   # uint64, one per word, texts one after another
    offsets: np.ndarray  # int64, text i has the words offsets[i]:offsets[i + 1]
    starts: np.ndarray   # int64, first byte of each word in `data`
    ends: np.ndarray     # int64, byte after each word
    data: np.ndarray     # uint8, the UTF-8 bytes of all texts


def mix(x: np.ndarray) -> np.ndarray:
    """The finalizer of splitmix64: a bijection of 64-bit values that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    if lower:
        values[65:91] = values[97:123]
    return values


@functools.cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """r^i and r^-i modulo 2^64 for an odd r."""
    r = 0x2545F4914F6CDD1D
    up, down = np.full(n, r, np.uint64), np.full(n, pow(r, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its offsets into them; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, lower: bool = True, breaks: np.ndarray = _ASCII_SPACE,
               split_last: str = "") -> Words:
    """Words of every text: the longest runs of bytes that `breaks` does not mark.

    `lower` folds A-Z before hashing. A character of `split_last` (ASCII) becomes
    a word of its own where it ends a run, after an ASCII letter or digit.
    """
    data, offsets = text_bytes(texts)
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    hashes, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    values = _byte_values(lower)
    last = np.zeros(256, bool)
    last[list(split_last.encode())] = True
    at = 0
    while at < len(data):
        to = min(at + SPAN_BYTES, len(data))
        while to < len(data):  # on to the next break, so that no word is cut
            ahead = np.flatnonzero(breaks[data[to:to + 4096]])
            if len(ahead):
                to += int(ahead[0])
                break
            to = min(to + 4096, len(data))
        span = data[at:to]
        inside, edge = ~breaks[span], edges[at:to + 1].copy()
        edge[0] = edge[-1] = True
        if split_last:
            final = last[span] & inside
            final &= np.append(~inside[1:], True) | edge[1:]
            final[1:] &= _ALNUM[span[:-1]]
            final[0] = False
            edge[:-1] |= final
        first = inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        final = inside.copy()
        final[:-1] &= ~inside[1:] | edge[1:-1]
        a, b = np.flatnonzero(first), np.flatnonzero(final) + 1
        up, down = _powers(SPAN_BYTES * 2 if len(span) < SPAN_BYTES * 2 else len(span))
        sums = np.zeros(len(span) + 1, np.uint64)
        np.cumsum(values[span] * up[:len(span)], out=sums[1:])
        hashes.append(mix((sums[b] - sums[a]) * down[a]))
        starts.append(a + at)
        ends.append(b + at)
        at = to
    firsts = np.concatenate(starts)
    return Words(np.concatenate(hashes), np.searchsorted(firsts, offsets), firsts, np.concatenate(ends), data)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words, and each text's offsets into them.

    A text with fewer words gives one hash of all of them, one without words none.
    """
    count = np.diff(words.offsets)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(count)), runs)
    at = np.arange(offsets[-1]) - offsets[text] + words.offsets[text]
    end = words.offsets[text + 1]
    total = np.zeros(len(at), np.uint64)
    for i in range(size):
        here = at + i
        known = here < end
        part = words.hashes[np.minimum(here, len(words.hashes) - 1)] if len(words.hashes) else total
        total = mix(total * np.uint64(3) + np.where(known, part, np.uint64(i + 1)))
    return total, offsets


def slices(texts: pa.Array, most_bytes: int = 1 << 23) -> list[tuple[int, int]]:
    """Cut a column into runs of rows of about `most_bytes`; a longer text is a run of its own."""
    _, offsets = text_bytes(texts)
    cuts, at = [], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        cuts.append((at, min(to, len(texts))))
        at = cuts[-1][1]
    return cuts
