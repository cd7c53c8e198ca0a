"""The source mix: targets against plain Python, what shards draw, and the documents made of it."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F
from samples import WORD, plain_targets, prose

from keyfold.llm import jobs, mixing


def assert_mix(rows, found):
    """`rows` and `found` are by document: source and size, and source, size, source_size, target and taken."""
    sizes = defaultdict(int)
    for source, size in rows:
        sizes[source] += size
    want, taken = plain_targets(dict(sizes)), defaultdict(int)
    assert Counter((s, n) for s, n, *_ in found) == Counter(rows)
    for source, size, source_size, target, used in found:
        assert source_size == sizes[source] and abs(target - want[source]) < 1e-6 * max(1, want[source])
        assert 0 <= used <= 3 * size
        taken[source] += used
    for source, target in want.items():
        assert abs(taken[source] - target) <= 2 + target / 500, (source, target, taken[source])


def test_targets_are_met(spark):
    sizes = [("a", 40_000), ("a", 1), ("b", 100), ("B", 7), (None, 900), (None, 0), ("é", 1), ("🙂", 65), ("￿", 64), ("zero", 0)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(sizes)], "doc_id int, source string, size bigint")
    plan = mixing.mix(docs, "doc_id")
    assert_mix(sizes, [(r.source, r["size"], r.source_size, r.target, r.taken) for r in mixing.taken_words(plan).collect()])


def test_shards_draw_their_counts(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], 500) for i in range(200)], "doc_id int, source string, size bigint")
    draws = []
    for seed in (1, 2, 1):
        plan = mixing.mix(docs, "doc_id", seed=seed, shard_blocks=100)
        counts = {(r.shard, r.source): r.slots for r in plan.counts.collect()}
        draws.append(counts)
        # what the shards hold is what was drawn: a slot is a block, which may lie in several documents
        held = plan.pieces.join(plan.documents.select("_row", "source"), "_row").groupBy("shard", "source").agg(
            F.count_distinct("place").alias("n")).collect()
        assert {(r.shard, r.source): r.n for r in held} == counts
    assert draws[0] == draws[2] != draws[1]
    assert len({n for (_, s), n in draws[0].items() if s == "a"}) > 3
    assert [sum(n for (_, s), n in d.items() if s == "a") for d in draws] == [sum(n for (_, s), n in draws[0].items() if s == "a")] * 3


def test_mixed_documents_keep_their_own_columns(spark):
    text = prose(1, 200)
    rows = [(1, text, "a", 10), (1, text, "b", 20), (1, text, "b", 20), (2, prose(2, 300), "a", 30), (None, prose(3, 90), None, 40), (3, None, "a", 50)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, size int")
    mixed = mixing.mixed_documents(docs).collect()
    assert {(r.doc_id, r.source, r["size"]) for r in mixed} <= {(i, s, n) for i, _, s, n in rows}
    words = defaultdict(int)
    for r in mixed:
        words[r.source] += len(WORD.findall(r.text))
    for source, target in plain_targets({"a": 500, "b": 400, None: 90}).items():
        assert abs(words[source] - target) <= 2
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_the_job_covers_all_documents(spark, odd_dir):
    source = spark.read.parquet(f"{odd_dir}/documents.parquet").select("source", "text").collect()
    found = jobs.source_mix(spark, odd_dir).collect()
    assert_mix([(r.source, len(WORD.findall(r.text or ""))) for r in source], [(r.source, r["size"], r.source_size, r.target, r.taken) for r in found])
