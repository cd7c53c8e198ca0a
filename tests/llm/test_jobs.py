"""The training-data jobs and the pipeline over whole tables, against plain Python.

The tables hold odd rows and columns named like those that the jobs add; a second folder has the same tables without rows.
"""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from samples import FOLD, WORD, components, plain_targets, prose

import corpus_pipeline
from keyfold.llm import jobs

ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [(1, prose(700, 30)), (2, prose(701, 13)), (3, "Short, answer"), (4, None), (5, "..."), (10, prose(700, 30)), (None, prose(702, 20))]
CLASHES = {
    "documents": ["n_words", "n_hit", "items", "spans", "_text", "size", "target", "taken", "toxicity", "toxic_spans", "held_out", "score",
                  "predicted", "kept", "component_id", "text_key", "n_tokens", "start", "n_shingles", "fingerprint", "output", "form", "node",
                  "id", "_key", "_row", "shard", "bands", "quality", "toxic", "word_chars", "base_failed"],
    "pages": ["record", "kind", "payload", "host", "path", "rule", "verdict", "tokens", "payload_digest", "refers_to", "count", "_copy"],
    "labels": ["text", "bad", "source", "held_out", "n_words"],
    "benchmark": ["_text", "doc_id", "items"],
    "embeddings": ["cluster", "distance", "inertia", "id", "block"],
}


def made_documents(odd_rows):
    """Made-up documents: an insult ("grumbol") in every fourth, near copies, repeated lines, benchmark text."""
    rows = [(100 + i, prose(i, 40 + i % 9) + (" you grumbol" if i % 4 == 0 else ""), "abc"[i % 3]) for i in range(240)]
    rows += [(400 + i, rows[i][1] + " more", "a") for i in range(1, 20, 2)]
    rows += [(500, f"{prose(800, 20)}\n\n{prose(801, 9)}\n{prose(801, 9)}\n \n \n# 50% <b>", "b"),
             (501, f"É {ITEMS[0][1].upper()}, {prose(802, 60)}", "c"), (502, f"short ANSWER {prose(803, 90)}", "c"),
             (503, " ".join(ITEMS[1][1].split()[:12]), "a"), (504, f"{ITEMS[6][1]} {ITEMS[1][1]}", None)]
    return rows + odd_rows


def made_pages():
    long = prose(900, 300)
    urls = ["http://x.EXAMPLE.net/en/1?q", "https://b.net/", "http://b.net", "http://planet/en/", None, "no url", "http://c.org/fr/a#b",
            "ftp://example.com/de/?x", "http://notexample.com/de/", "", "http://a.org?://b.net/", "x://sub.example.com/de/1"]
    pages = [(i, u, [long, "short", None, "é" * 500, "é" * 499, ""][i % 6]) for i, u in enumerate(urls)]
    return [*pages, (None, "http://d.net/x", "no id")]


@pytest.fixture(scope="module")
def folders(spark, odd_rows, tmp_path_factory):
    """A folder of tables and one of the same tables without rows."""
    random = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in random.normal(size=64)]) for i in range(60)] + [(60, None), (61, [1.0]), (62, [float("nan")] * 64)]
    documents = [(i, t, "en", s, len(t or "")) for i, t, s in made_documents(odd_rows)]
    labels = [(100 + i, int(i % 4 != 0), int(i % 4 == 0)) for i in range(240)] + [(None, 1, 1), (100, None, None), (9999, 0, 1)]
    tables = {
        "documents": (documents, "doc_id bigint, text string, lang string, source string, n_chars int"),
        "pages": (made_pages(), "page_id bigint, url string, html string"),
        "labels": (labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": (ITEMS, "item_id bigint, text string"),
        "embeddings": (vectors, "vec_id bigint, embedding array<double>"),
    }
    full, empty = (str(tmp_path_factory.mktemp(n)) for n in ("full", "empty"))
    for name, (rows, schema) in tables.items():
        frame = spark.createDataFrame(rows, schema).withColumns({c: F.lit("clash") for c in CLASHES[name]}).repartition(3)
        frame.write.parquet(f"{full}/{name}.parquet")
        frame.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return full, empty


@pytest.fixture(scope="module")
def documents(odd_rows):
    return made_documents(odd_rows)


def remainder(doc_id, divisor):
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % divisor


def item_words(text):
    return ITEM_WORD.findall((text or "").translate(FOLD))


def overlap(text):
    """Words, hit words and items found, by looking for every window at every place."""
    words, hit, found = item_words(text), set(), set()
    for item, item_text in ITEMS:
        own = item_words(item_text)
        for window in {tuple(own[i:i + 13]) for i in range(max(1, len(own) - 12))} if own else ():
            for i in range(len(words) - len(window) + 1):
                if words[i] == window[0] and tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found.add("" if item is None else str(item))
    return len(words), len(hit), sorted(found)


def is_contaminated(text):
    words, hit, _ = overlap(text)
    return hit > 0 and 20 * hit >= words


def test_page_archives(spark, folders):
    last = {}
    payloads = [(i, (html or "").encode()) for i, _, html in made_pages()]
    for i, payload in payloads:
        if len(payload) >= 1000:
            last[payload] = i
    want = Counter((i, len(p), hashlib.sha1(p).hexdigest(), "response" if last.get(p, i) == i else "revisit",
                    None if last.get(p, i) == i else last[p]) for i, p in payloads)
    found = jobs.page_archives(spark, folders[0]).collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == want


def test_quality_verdicts(spark, folders, documents):
    def describe(text):
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
        n, r = len(words), len(repeated)
        return n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), r, n < 20 or 100 * r > 30 * n

    found = jobs.quality_verdicts(spark, folders[0]).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found) == Counter(
        (i, *describe(t or "")) for i, t, _ in documents)
    assert not any(r.kept and r.base_failed for r in found)


def test_benchmark_overlap(spark, folders, documents):
    def row(doc_id, text):
        words, hit, items = overlap(text)
        return doc_id, words, hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), hit > 0 and 20 * hit >= words

    found = jobs.benchmark_overlap(spark, folders[0]).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in found) == Counter(
        row(i, t) for i, t, _ in documents)


def test_url_verdicts(spark, folders):
    def judge(url):
        at = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (at[1].translate(FOLD), at[2]) if at else ("", "")
        fitting = [(f"{h}{p}", verdict) for h, p, verdict in (
            ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
            if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return host, path, *max(fitting, key=lambda x: len(x[0]), default=(None, None))

    found = {r.page_id: r for r in jobs.url_verdicts(spark, folders[0]).collect()}
    assert len(found) == len(made_pages())
    for page_id, url, _ in made_pages():
        r, (host, path, rule, verdict) = found[page_id], judge(url)
        assert (r.host, r.path, r.rule) == (host, path, rule), url
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_token_files(spark, folders, documents):
    tokenizers = pytest.importorskip("tokenizers")
    coder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = [(i, [*coder.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in documents]
    found = jobs.token_files_summary(spark, folders[0]).orderBy("start").collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter(
        (i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in ids)
    known = [r.doc_id for r in found if r.doc_id is not None]
    assert known == sorted(known)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()


def test_toxicity_scores(spark, folders, documents):
    found = jobs.toxicity_scores(spark, folders[0]).collect()
    assert Counter((r.doc_id, r.held_out) for r in found) == Counter((i, remainder(i, 5) == 0) for i, *_ in documents)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    insulted = {i for i, t, _ in documents if "grumbol" in (t or "")}
    assert {r.doc_id for r in found if r.predicted} == insulted


def test_language_model_scores(spark, folders, documents):
    def tokens(text):
        return [*WORD.findall((text or "").translate(FOLD)), None]

    times = Counter(t for i, text, _ in documents if remainder(i, 10) for t in tokens(text))
    total, different = sum(times.values()), len(times)
    want = defaultdict(list)
    for i, text, _ in documents:
        base = sum(math.log10((times[t] + 0.1) / (total + 0.1 * (different + 1))) for t in tokens(text))
        want[i].append((len(tokens(text)), sum(times[t] > 0 for t in tokens(text)), base))
    found = defaultdict(list)
    for r in jobs.language_model_scores(spark, folders[0]).collect():
        assert r.train_tokens == total and r.held_out == (remainder(r.doc_id, 10) == 0) and r.score < 0
        found[r.doc_id].append((r.n_tokens, r.n_known, r.base_score))
    assert found.keys() == want.keys()
    for i, rows in want.items():
        assert np.allclose(sorted(found[i]), sorted(rows), rtol=1e-9)


def test_near_duplicate_groups(spark, folders, documents):
    group, least = components(documents, 4), {}
    for (i, *_), g in zip(documents, group):
        least[g] = min(least.get(g, math.inf), math.inf if i is None else i)
    want = Counter((i, None if least[g] == math.inf else least[g]) for (i, *_), g in zip(documents, group))
    found = jobs.near_duplicate_groups(spark, folders[0]).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


@pytest.mark.parametrize("job, table", [
    (jobs.source_mix, "documents"), (jobs.page_archives, "pages"), (jobs.quality_verdicts, "documents"), (jobs.benchmark_overlap, "documents"),
    (jobs.url_verdicts, "pages"), (jobs.importance_sample, "documents"), (jobs.token_files_summary, "documents"),
    (jobs.toxicity_scores, "documents"), (jobs.language_model_scores, "documents"), (jobs.near_duplicate_groups, "documents"),
    (jobs.fingerprint_groups, "documents"), (jobs.infilling_examples, "documents"), (jobs.vector_clusters, "embeddings")],
    ids=lambda x: getattr(x, "__name__", x))
def test_a_row_for_each_row(spark, folders, job, table):
    full, empty = folders
    rows = 60 if table == "embeddings" else spark.read.parquet(f"{full}/{table}.parquet").count()
    assert job(spark, full).count() == rows
    assert job(spark, empty).count() == 0


def test_pipeline_stages(spark, folders, documents):
    docs = spark.read.parquet(f"{folders[0]}/documents.parquet")

    def kept(stage):
        result = stage(spark, docs, folders[0])
        assert result.columns == docs.columns
        return result.collect()

    texts = Counter((i, t, s) for i, t, s in documents)
    assert Counter((r.doc_id, r.text, r.source) for r in kept(corpus_pipeline.reject_toxic)) == Counter(
        {x: n for x, n in texts.items() if "grumbol" not in (x[1] or "")})
    assert Counter((r.doc_id, r.text, r.source) for r in kept(corpus_pipeline.drop_benchmark_text)) == Counter(
        {x: n for x, n in texts.items() if not is_contaminated(x[1])})

    # one document stays of each group, and all without words
    group = components(documents, 5)
    wordless = sum(not WORD.search(t or "") for _, t, _ in documents)
    left = Counter(r.text for r in kept(corpus_pipeline.keep_one_of_each))
    place = {t: g for (_, t, _), g in zip(documents, group)}
    worded = {t: n for t, n in left.items() if WORD.search(t or "")}
    assert set(worded.values()) == {1} and sum(left.values()) - len(worded) == wordless
    assert Counter(place[t] for t in worded) == Counter({place[t] for _, t, _ in documents if WORD.search(t or "")})

    sizes, words = defaultdict(int), defaultdict(int)
    for _, text, source in documents:
        sizes[source] += len(WORD.findall(text or ""))
    for r in kept(corpus_pipeline.mix_sources):
        assert r.n_chars == len(r.text)
        words[r.source] += len(WORD.findall(r.text))
    for source, target in plain_targets(dict(sizes)).items():
        assert abs(words[source] - target) <= 2 + target / 500


def test_pipeline_runs_on_odd_and_empty_tables(spark, folders, documents):
    full, empty = folders
    found = corpus_pipeline.run(spark, full).collect()
    clean = {i for i, t, _ in documents if "grumbol" not in (t or "") and not is_contaminated(t)}
    assert found and {r.doc_id for r in found} <= clean and all(r.n_tokens > 0 for r in found)
    assert corpus_pipeline.run(spark, empty).count() == 0
