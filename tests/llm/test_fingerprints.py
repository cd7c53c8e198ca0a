"""SimHash fingerprints and groups against plain Python over all pairs."""

import re

import pytest
import xxhash
from pyspark.sql import functions as F
from samples import prose

from keyfold.llm import fingerprints, jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = {i: i + 32 for i in range(65, 91)}


def plain_fingerprint(text, size):
    w = WORD.findall((text or "").translate(FOLD))
    runs = [" ".join(w[i:i + size]) for i in range(len(w) - size + 1)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """The least value that each different one reaches in steps of at most 4 bits."""
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    ordered = sorted(root)
    for i, a in enumerate(ordered):
        for b in ordered[:i]:
            if (a ^ b).bit_count() <= 4:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {v: top(v) for v in ordered}


def assert_groups(rows, found, size):
    own = [plain_fingerprint(text, size) for _, text in rows]
    group = plain_groups(own)
    least = {}
    for (doc, _), v in zip(rows, own):
        if doc is not None:
            least[group[v]] = min(doc, least.get(group[v], doc))
    want = [(doc, f"{v:016x}", least.get(group[v])) for (doc, _), v in zip(rows, own)]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.fingerprint, r.component_id)) for r in found)


def test_groups_match_all_pairs(spark):
    rows = []
    for base in range(8):  # copies that differ in one word, and copies of these
        text = prose(base, 300).split()
        for copy in range(20):
            text = list(text)
            text[(copy * 37 + base) % 300] = f"new{copy}"
            rows.append((len(rows) + 1, " ".join(text)))
    rows += [(200, ""), (199, None), (201, " \n"), (None, "a b"), (None, "a  B"), (202, "a b c d e"), (202, "a b c d e"), (203, "É é")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, node string, component_id int").repartition(5)
    assert_groups(rows, fingerprints.fingerprint_groups(docs, shingle=4).collect(), 4)


@pytest.mark.parametrize("crowded", [64, 2, 0])
def test_crowded_cells_lose_no_link(spark, monkeypatch, crowded):
    monkeypatch.setattr(fingerprints, "CROWDED", crowded)
    state, values = 12345, {0, -1, 1 << 62}
    for _ in range(12):  # families of values some bits apart
        state = (state * 6364136223846793005 + 1442695040888963407) % (1 << 64)
        value = state
        for step in range(10):
            value ^= sum(1 << (state >> 5 * j + step) % 64 for j in range(1 + step % 6))
            values.add(value - (1 << 64) if value >= 1 << 63 else value)
    links = fingerprints.close_fingerprints(spark.createDataFrame([(v,) for v in values], "node bigint")).collect()
    unsigned = {v % (1 << 64) for v in values}
    assert all(0 < ((a ^ b) % (1 << 64)).bit_count() <= 4 for a, b in links)
    found = {v: v for v in unsigned}
    for _ in unsigned:  # spread the least value over the links until nothing changes
        before = dict(found)
        for a, b in links:
            a, b = a % (1 << 64), b % (1 << 64)
            found[a] = found[b] = min(found[a], found[b])
        if found == before:
            break
    assert found == plain_groups(unsigned)


def test_segment_counts(spark):
    values = [0, -1, 1, 2, 3, 0b1001, -(1 << 63)]
    rows = spark.createDataFrame([(v,) for v in values], "v bigint").select("v", fingerprints.segment_counts(F.col("v")).alias("c")).collect()
    for v, c in rows:
        assert all((c >> 2 * i & 3) == (v >> 2 * i & 3).bit_count() for i in range(32))


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = prose(3, 500) + "\n" + "y" * 90 + "  END"
    whole = fingerprints.fingerprint(text.encode(), 4)
    monkeypatch.setattr(fingerprints, "PIECE_BYTES", 7)
    assert fingerprints.fingerprint(text.encode(), 4) == whole
    assert whole % (1 << 64) == plain_fingerprint(text, 4)


def test_the_job_and_empty_tables(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert_groups(rows, jobs.fingerprint_groups(spark, odd_dir).collect(), 4)
    assert fingerprints.fingerprint_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
