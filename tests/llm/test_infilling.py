"""Text with its middle moved to the end: every column against plain Python, and back to the exact text."""

import hashlib

import pytest
from pyspark.sql import functions as F
from samples import prose

from keyfold.llm import infilling, jobs

# made-up texts: markers and parts of them, several scripts, combining marks, blank and empty texts
TEXTS = ["a", "é́x 漢字 🙂🙂", "<P", "S><", "no <M> here", "<S>", "", None, " \n\t ", "<<>>", "x" * 5000 + "🙂", prose(1, 400)]


def expected(doc, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    return [(i, TEXTS[i % len(TEXTS)], "kept", i) for i in range(240)] + [(5, "twice", "kept", 0)] * 2


def test_every_column_matches_plain_python(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string, extra int").repartition(3)
    found = infilling.fill_in_middle(docs).withColumn("back", infilling.restored()).collect()
    assert sorted((r.doc_id, r.extra, r.n_units, r.form, r.prefix_units or 0, r.middle_units or 0, r.output) for r in found) == sorted(
        (i, extra, n, form, a or 0, b or 0, out) for i, t, _, extra in rows for n, form, a, b, out in [expected(i, t)])
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert sorted((r.doc_id, r.extra, r.back) for r in found) == sorted((i, extra, t or "") for i, t, _, extra in rows)


@pytest.mark.parametrize("unit", ["word", "line"])
def test_cuts_fall_between_units(spark, unit):
    text = "  one two\tthree\n\nfour  five\nsix "
    docs = spark.createDataFrame([(i, text) for i in range(60)], "doc_id int, text string")
    whole = infilling.Layout(rearranged=100, suffix_first=0)
    found = infilling.fill_in_middle(docs, unit=unit, layout=whole).withColumn("back", infilling.restored(layout=whole)).collect()
    assert {r.back for r in found} == {text} and {r.n_units for r in found} == ({7} if unit == "word" else {4})
    for r in found:
        prefix = r.output[3:r.output.index("<S>")]
        assert prefix in ("", text) or (prefix[-1].isspace() if unit == "word" else prefix[-1] == "\n")


def test_markers_that_texts_could_complete_are_refused():
    for markers in (("<P>", "<P>>", "<M>"), ("|a|", "|b|", "|c|"), ("", "a", "b")):
        with pytest.raises(ValueError):
            infilling.Layout(*markers)


def test_ids_may_be_null_and_tables_empty(spark):
    docs = spark.createDataFrame([(None, "some text"), (None, None)], "doc_id bigint, text string")
    found = infilling.fill_in_middle(docs).withColumn("back", infilling.restored()).collect()
    assert sorted(r.back for r in found) == ["", "some text"]
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_the_job_digests_whole_texts(spark, odd_dir):
    found = {(r.doc_id, r.restored_sha256) for r in jobs.infilling_examples(spark, odd_dir).collect()}
    source = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()
    assert found == {(r.doc_id, hashlib.sha256(r.text.encode()).hexdigest()) for r in source}
    results = {(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256) for r in jobs.infilling_examples(spark, odd_dir).collect()}
    assert results == {(r.doc_id, *e[:4], hashlib.sha256(e[4].encode()).hexdigest())
                       for r in source for e in [expected("" if r.doc_id is None else r.doc_id, r.text)]}
