"""Training-data operators against brute force, exact round trips and held-out accuracy."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from samples import WORD, components, prose
from pyspark.sql import functions as F

import corpus_pipeline
from keyfold.llm import (archives, decontamination, importance, jobs, mixing, near_duplicates, ngram_model, quality_rules, token_files,
                         toxicity, url_filters, words)
from keyfold.llm.shared_files import map_array
from keyfold.storage import fresh_folder


def test_hashes_depend_on_words_alone():
    texts = ["The  cat\n", None, "", "the\x0bcat the", "x" * 300_000 + " the"]
    found = words.hash_words(pa.array(texts))
    assert np.diff(found.offsets).tolist() == [len(WORD.findall(t or "")) for t in texts]
    h = found.hashes
    assert h[0] == h[2] == h[4] == h[6] and h[1] == h[3] and len(set(h.tolist())) == 3


def test_near_duplicates_match_all_pairs(spark):
    rows = []
    for base in range(6):  # groups whose members differ in more and more words
        text = prose(base, 120).split()
        for copy in range(12):
            changed = list(text)
            for i in range(copy // 2):
                changed[(i * 37 + copy) % 120] = f"new{copy}{i}"
            rows.append((len(rows), " ".join(changed)))
    rows += [(len(rows) + i, t) for i, t in enumerate(["a b", "A b", "a b c", "", None, " "])]
    group = components(rows, 4)
    least = defaultdict(lambda: 1 << 60)
    for (doc, _), g in zip(rows, group):
        least[g] = min(least[g], doc)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), shingle=4).collect()
    assert {r.doc_id: r.component_id for r in found} == {doc: least[g] for (doc, _), g in zip(rows, group)}


def test_near_duplicates_at_a_lower_threshold(spark):
    assert near_duplicates.banding(80) == near_duplicates.banding(100) == (40, 6)
    rows = [(0, "a b"), (1, "a b c")]  # half of the words or more are the same in each pair
    for i in range(1, 60):
        same = [f"same{i}x{j}" for j in range(20)]
        rows += [(2 * i + k, " ".join([*same, *(f"own{i}x{k}x{j}" for j in range(9))])) for k in (0, 1)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), shingle=1, percent=50).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in found)


def test_lone_nodes_of_a_bucket_all_meet(spark):
    # the greatest node is linked to one outside the bucket, so that a middle one has the greatest root
    bucket = spark.createDataFrame([(1, bytearray(n), bytearray(b"b"), bytearray(b"e")) for n in (b"b", b"c", b"d", b"e")],
                                   "band bigint, node binary, low binary, high binary")
    groups = spark.createDataFrame([(bytearray(n), bytearray(b"a")) for n in (b"a", b"e")], "node binary, root binary")
    tasks = near_duplicates._unsettled(bucket, groups).collect()
    assert {(bytes(r.node), r.guest) for r in tasks} == {(n, g) for n in (b"c", b"d") for g in (True, False)}


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [prose(i, 50) for i in range(6)]
    near = texts[0] + " more"
    rows = [(None, texts[0]), (None, near), (None, texts[1]), (None, texts[2]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (7, texts[4]),
            (8, texts[5]), (None, texts[5]), (None, None), (None, None), (9, "")]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    found = Counter((r.doc_id, texts[0] if r.text == near else r.text) for r in kept)
    assert found == Counter([(None, t) for t in texts[:3]] + [(7, texts[3]), (7, texts[4]), (8, texts[5]), (None, None), (None, None), (9, "")])


def test_benchmark_spans_are_the_hit_words(spark):
    item = prose(50, 20)
    docs = [(1, f'É "{item.upper()}", {prose(51, 30)}'), (2, prose(52, 50)), (3, None), (4, "Short answer!"), (5, " ".join(item.split()[:12]))]
    found = {r.doc_id: r for r in decontamination.find_benchmark_text(
        spark.createDataFrame(docs, "doc_id int, text string"),
        spark.createDataFrame([(1, item), (2, "short ANSWER"), (3, None), (4, "...")], "item_id int, text string")).collect()}
    assert [(found[i].n_hit, found[i]["items"]) for i in range(1, 6)] == [(20, ["1"]), (0, []), (0, []), (2, ["2"]), (0, [])]
    span = found[1].spans[0]
    assert docs[0][1][span.start:span.end] == item.upper()


@pytest.mark.parametrize("width", [1, 3, 8, 13, 16, 17, 32])
def test_packed_ids_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001, dtype=np.uint64).astype(np.uint32)
    packed = token_files.pack(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    assert (token_files.unpack(packed, width, 5, 998) == ids[5:998]).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, odd_docs, odd_rows):
    tokenizers = pytest.importorskip("tokenizers")
    path, out = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), fresh_folder(spark, "tokens")
    token_files.write_tokens(odd_docs, out, path, 2, by_word=True)
    coder = tokenizers.Tokenizer.from_file(path)
    want = Counter((i, zlib.crc32(np.array(coder.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes())) for i, t, _ in odd_rows)
    rows = token_files.read_documents(spark, out).orderBy("start").collect()
    assert Counter((r.doc_id, r.ids_crc32) for r in rows) == want
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()


def test_pages_without_id_are_listed(spark, tmp_path):
    pages = [(1, "http://a/", "x" * 2000), (None, "http://b/", "short"), (None, "http://c/", None), (3, None, "x" * 2000)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in jobs.page_archives(spark, str(tmp_path)).collect()}
    assert found == {(1, 2000, "revisit", 3), (3, 2000, "response", None), (None, 5, "response", None), (None, 0, "response", None)}


def test_special_tokens_are_encoded_as_the_tokenizer_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coder = token_files.encoder(path, True)
    special = coder.tokenizer.id_to_token(0)
    texts = ["plain text, here.", f"a {special} b", f"A {special.upper()} b", f"x{special}Y, end.", None, "plain text, here."]
    ids, counts = coder.encode(pa.array(texts))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [
        coder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_ngram_probabilities_sum_to_one(spark):
    model = ngram_model.train(spark.createDataFrame([(prose(i, 50),) for i in range(40)], "text string"))
    vocabulary = sorted({w for i in range(40) for w in prose(i, 50).split()})
    first = vocabulary[0]
    # what follows a word: every known word, the end, and one unknown word
    after = ngram_model.score_texts(model, pa.array([f"{first} {w}" for w in [*vocabulary, "unseen"]]))[3]
    end = ngram_model.score_texts(model, pa.array([*[f"{w}" for w in [*vocabulary, "unseen"]], ""]))[3]
    ends = {w: s for w, s in zip([*vocabulary, "unseen"], end)}
    stop = {w: ngram_model.score_texts(model, pa.array([f"{w} {w}"]))[3][0] for w in [first]}
    assert all(s < 0 for s in [*after, *ends.values(), *stop.values()])
    texts = [prose(900 + i, 40) for i in range(5)]
    n, known, base, score = ngram_model.score_texts(model, pa.array(texts))
    assert (n == 41).all() and (known <= 41).all() and np.isfinite(base).all() and np.isfinite(score).all()


@pytest.mark.parametrize("length, rows", [(2, 1), (3, 1), (3, 500), (4, 70), (2, 500)])
def test_packed_runs_round_trip(length, rows):
    runs = np.random.default_rng(rows).integers(0, 1 << 32, (rows, length), dtype=np.uint64).astype(np.uint32)
    packed = ngram_model._packed_runs((runs[:, 0] % 3).astype(np.int32), runs, np.ones(rows, np.uint32)).column("keys").to_pylist()
    assert sorted(map(tuple, np.concatenate([ngram_model._unpacked_runs(x, length) for x in packed]).tolist())) == sorted(map(tuple, runs.tolist()))


def test_stored_runs_are_found_with_their_counts(tmp_path):
    random = np.random.default_rng(2)
    keys = np.unique(np.concatenate([random.integers(0, 1 << 64, 5000, dtype=np.uint64), np.array([0, (1 << 64) - 1], np.uint64)]))
    times = random.integers(1, 600, len(keys))
    model = ngram_model.Model(str(tmp_path), (0,), 1, 1, 1, 2)
    ngram_model._write_runs(model, 2, 0, keys, times)
    ngram_model._write_runs(model, 2, 1, keys[:0], times[:0])
    wanted = np.concatenate([keys, random.integers(0, 1 << 64, 5000, dtype=np.uint64)])
    found = model.fetch(np.tile(wanted, 2), np.repeat([0, 1], len(wanted)), "runs2", "times2")
    assert (found == np.concatenate([times, np.zeros(5000 + len(wanted), int)])).all()


def test_array_files_of_a_large_model_stay_mapped(tmp_path):
    names = [str(tmp_path / f"{i}.npy") for i in range(5000)]
    for i, name in enumerate(names):
        np.save(name, np.array([i]))
    first = [map_array(name) for name in names]
    assert all(map_array(name) is array and array[0] == i for i, (name, array) in enumerate(zip(names, first)))


@pytest.mark.parametrize("shares", [1, 7])
def test_ngram_model_uses_all_words_before(spark, monkeypatch, shares):
    # what follows "x" depends on the word before it
    texts = [f"{a} x {b}" for a, b in (("a", "b"), ("c", "d")) for _ in range(20)] + [prose(i, 30) for i in range(20)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    if shares > 1:
        monkeypatch.setattr(ngram_model, "RUN_TOKENS", sum(len(t) + 1 for t in texts) // 6 // shares)
    for order in (2, 3, 4):
        model = ngram_model.train(docs, order=order)
        right, wrong = ngram_model.score_texts(model, pa.array(["a x b", "a x d"]))[3]
        assert right > wrong + 0.5 if order > 2 else abs(right - wrong) < 1e-9
        # all words, the end and an unknown word share the probability of 1 after "a x"
        known = sorted({w for t in texts for w in t.split()})
        ids, counts = model.look_up(np.sort(words.hash_words(pa.array([" ".join(known)])).hashes))
        assert (ids >= 0).all() and counts.sum() + len(texts) == model.n_tokens
        chance = ngram_model.chances(model, pa.array([f"a x {w}" for w in [*known, "unseen"]] + ["a x"]))
        assert abs(sum(c[2] for c in chance) - 1) < 1e-9


def test_toxic_words_are_found_in_unseen_text(spark):
    # "grumbol" is a made-up insult
    docs = [(i, prose(i, 40) + (" you grumbol" + "sen"[i % 3] if i % 4 == 0 else "")) for i in range(400)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    found = toxicity.find_toxic_text(frame.where("doc_id >= 300"), toxicity.fit(frame, labels)).collect()
    assert all((r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in found)
    assert all("grumbol" in r.text[s.start:s.end] for r in found for s in r.toxic_spans)


def test_insults_are_learned_if_rare_or_quoted(spark):
    # made-up insults: "grumbol" is also in some clean documents, "snarvik" in few toxic ones
    def insult(i):
        return " you snarvik" if i % 100 == 0 else " you grumbol" if i % 4 == 0 or i % 50 == 1 else ""
    docs = [(i, prose(i, 40) + insult(i)) for i in range(1000)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id bigint, toxic int")
    found = toxicity.find_toxic_text(frame.where("doc_id >= 800"), toxicity.fit(frame, labels)).collect()
    assert all((r.toxicity >= 0.5) == bool(insult(r.doc_id)) for r in found)


def test_archives_give_back_every_payload(spark):
    pages = [(1, "http://a/", prose(1, 20_000)), (2, "http://b/", "é" * 900), (3, None, "é" * 900), (4, "x", None), (5, "y", "WARC/1.1\r\n\r\n")]
    path = fresh_folder(spark, "archives")
    archives.write_archives(spark.createDataFrame(pages, "page_id int, url string, html string"), path)
    found = {r.page: r for r in archives.read_pages(spark, path, payloads=True).withColumn("page", archives.page_of("record").cast("int")).collect()}
    assert {i: r.kind for i, r in found.items()} == {1: "response", 2: "revisit", 3: "response", 4: "response", 5: "response"}
    assert all(bytes(found[i].payload) == (html or "").encode() for i, _, html in pages if i != 2)
    assert found[2].payload_bytes == 1800 and ":3:" in found[2].refers_to
    assert archives.dechunked(archives.chunked(b"x" * 20_000)) == b"x" * 20_000


def test_mix_meets_targets_and_cuts_whole_words(spark):
    docs = spark.createDataFrame([(i, prose(i, 100), "abc"[min(i % 8, 2)]) for i in range(300)], "doc_id bigint, text string, source string")
    rows = mixing.taken_words(mixing.mix(docs.select("doc_id", "source", mixing.word_count("text").alias("size")), "doc_id")).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size
    assert all(abs(taken[s] - t) <= 64 for s, t in target.items())
    made = mixing.mixed_documents(docs).groupBy("source").agg(F.sum(mixing.word_count("text")).alias("n")).collect()
    assert {r.source: r.n for r in made} == taken


def test_repeated_windows_are_counted(spark):
    run = prose(9, 9)
    text = f"{run} middle {run}\n\n{run}\n{run}"
    row = quality_rules.describe(spark.createDataFrame([(text,)], "text string")).first()
    assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (37, 36, 1)


def test_longest_host_rule_wins(spark):
    rules = [url_filters.host_rule("net/", "block"), url_filters.host_rule("a.net/en/", "allow"), *url_filters.PAGE_RULES]
    urls = ["http://x.A.net/en/1?q", "https://b.net/", "http://b.net", "http://planet/en/", None, "no url", "http://c.org/cart/1"]
    found = url_filters.judge(spark.createDataFrame([(u,) for u in urls], "url string"), url_filters.rule_table(spark, rules)).collect()
    assert {r.url: (r.rule, r.verdict) for r in found} == dict(zip(urls, [
        ("a.net/en/", "allow"), ("net/", "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "block")]))


def test_importance_prefers_the_target(spark):
    docs = [(i, prose(i, 60) if i % 2 else " ".join(f"junk{i * j}" for j in range(60))) for i in range(200)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    kept = importance.resample(frame, frame.where("doc_id % 2 = 1 and doc_id < 100"), 0.5).where("kept").collect()
    assert len(kept) == 100 and sum(r.doc_id % 2 for r in kept) >= 95


def test_odd_and_empty_tables(spark, odd_docs):
    """Every operator gives a row for each document, whatever it holds."""
    labels = spark.createDataFrame([(1, 1, 0), (5, 0, 1), (5, None, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    items = spark.createDataFrame([(1, None)], "item_id int, text string")
    for docs in (odd_docs, odd_docs.limit(0)):
        rows, sized = docs.count(), docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
        assert near_duplicates.near_duplicates(docs).count() == rows
        assert decontamination.find_benchmark_text(docs, items).count() == rows
        assert mixing.taken_words(mixing.mix(sized, "doc_id")).count() == rows
        assert toxicity.find_toxic_text(docs, toxicity.fit(docs, labels)).count() == rows
        assert ngram_model.score(docs, ngram_model.train(docs)).count() == rows
        assert quality_rules.judge(docs, labels).count() == rows
        assert importance.resample(docs, labels, 0.5).count() == rows
        mixing.mixed_documents(docs).count()
