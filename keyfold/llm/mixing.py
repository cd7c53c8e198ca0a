"""Mix sources to target weights, block by block.

The words of each source form one stream, packed into blocks of equal length (to a word).
A source's target says how many slots of the mix it fills, and the last one may take part of a block. Each output
shard draws how many slots every source has in it: multinomial counts, given that all shards together
give each source its due. A source's slots are numbered shard by shard, and a pseudorandom permutation maps
each number to a block, so every block is used once before any is used twice. Permutations are computed, not
stored, and slots and documents meet by block number.

Everything runs on DataFrame functions. Hot sources are spread, as documents are ordered
and cut by size, never gathered by source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.tables import SPACES, WORD, running_totals, stored

#: Words in a block, blocks in an output shard, and rounds of a permutation.
BLOCK_WORDS, SHARD_BLOCKS, ROUNDS = 64, 1 << 18, 16
#: A source gives its size this many times at most.
MOST_REPEATS = 3
#: Slots that a row and a task expand.
_EXPANDED, _TASK_SLOTS = 1 << 14, 1 << 17
#: What the slots of a source carry: its first block and number of blocks, whole slots, and words of the last one.
_QUOTA = ["_block", "_blocks", "_whole", "_rest"]


def permuted(index: Column, size: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0..size-1 for each seed, by swap-or-not shuffling.

    Each round pairs every index with a partner and swaps the two or doesn't, as a hash of the pair says.
    """
    def swap(x: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, i), size) - x, size)
        return F.when(F.xxhash64(seed, i, F.greatest(x, partner)) % 2 == 0, x).otherwise(partner)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap)


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    trimmed = F.btrim(F.col(text), F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))).otherwise(0).cast("long")


@dataclass(frozen=True)
class Mix:
    """documents: columns given, size, source_size, target, _row; pieces: the words used of each document,
    with _row, shard, place (orders a shard at random), pass (how often the block was used before), first_word and
    words; counts: slots of each source in each shard."""

    documents: DataFrame
    pieces: DataFrame
    counts: DataFrame


def source_targets(sources: DataFrame) -> DataFrame:
    """Add `weight` and `target` to one row for each source.

    Sources weigh 1, 2, 3, 1, ... by code point, NULL last, and share the sum of all sizes by weight.
    No target exceeds MOST_REPEATS times the source's size; what is over goes to the others by weight.
    """
    ranked = stored(running_totals(sources.withColumn("_one", F.lit(1)), [F.col("source").asc_nulls_last()], "_one", "_rank", "sources")
                    .withColumn("weight", (F.col("_rank") % 3 + 1).cast("long")).drop("_one", "_rank", "_row"), "sources")
    most = F.col("source_size") * MOST_REPEATS
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while level != before:  # the level rises until no further source reaches its limit
        full = most <= F.col("weight") * F.lit(level)
        got, weight = ranked.agg(F.coalesce(F.sum(F.when(full, most)), F.lit(0)), F.sum(F.when(~full, F.col("weight")))).first()
        level, before = (total - got) / weight if weight else level, level
    return ranked.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(float(level))))


def _numbered(spans: DataFrame, count: str, keep: list[str]) -> DataFrame:
    """A row for each of `count` numbers, as _index from 0, expanded by many tasks whatever a row's count."""
    parts = spans.where(F.col(count) > 0).select(*keep, count, F.explode(F.expr(f"sequence(0, ({count} - 1) div {_EXPANDED})")).alias("_span"))
    tasks = spans.agg(F.coalesce(F.sum(count), F.lit(0))).first()[0] // _TASK_SLOTS + 1
    return parts.repartition(min(100_000, tasks), *keep, "_span").select(*keep, F.explode(F.sequence(
        F.col("_span") * _EXPANDED, F.least((F.col("_span") + 1) * _EXPANDED, F.col(count)) - 1)).alias("_index"))


def draw_counts(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """How many slots each source (a row of quotas) has in each shard, and _first, the number of its first one there.

    Each slot falls into a shard at random, so that a shard's counts are multinomial and each source fills all its slots.
    """
    shards = (quotas.agg(F.coalesce(F.sum("_slots"), F.lit(0))).first()[0] or 0) // shard_blocks + 1
    dealt = _numbered(quotas, "_slots", _QUOTA).withColumn("shard", F.pmod(F.xxhash64("_block", "_index", F.lit(seed)), F.lit(shards)))
    counts = dealt.groupBy(*_QUOTA, "shard").agg(F.count("*").alias("slots"))
    before = Window.partitionBy("_block").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each shard
    return stored(counts.withColumn("_first", F.coalesce(F.sum("slots").over(before), F.lit(0))), "counts")


def mix(docs: DataFrame, order: str, source: str = "source", size: str = "size", seed: int = 1,
        shard_blocks: int = SHARD_BLOCKS) -> Mix:
    """Plan a mix of documents of which `size` gives the number of words.

    Documents without words are never used. Repeated rows are documents of their own. Runs with the same rows and seed agree.
    """
    rest = [c for c in docs.columns if c not in (source, size)]
    # stored, as sorting reads its input twice and sizes may take a pass over the texts
    sized = stored(docs.select(*rest, F.col(source).alias("source"), F.col(size).alias("size")), "sizes")
    placed = running_totals(sized, [F.col("source").asc_nulls_last(), F.col(order), F.xxhash64(*sized.columns)], "size", "_start", "mix")
    sources = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("_start").alias("_from")))
    # the first _longer blocks of a source have a word more than the others
    blocks = F.expr(f"(source_size + {BLOCK_WORDS - 1}) div {BLOCK_WORDS}")
    due = F.coalesce(F.try_divide("target", "source_size") * F.col("_blocks"), F.lit(0.0))
    quotas = (sources.withColumn("_blocks", blocks)
              .withColumn("_words", F.expr("source_size div greatest(_blocks, 1)")).withColumn("_longer", F.expr("source_size % greatest(_blocks, 1)"))
              .withColumn("_whole", F.floor(due)).withColumn("_rest", F.round((due - F.col("_whole")) * F.try_divide("source_size", "_blocks")))
              .withColumn("_slots", F.col("_whole") + F.when(F.col("_rest") > 0, 1).otherwise(0)))
    numbered = stored(running_totals(quotas, [F.col("_from"), F.col("source_size")], "_blocks", "_block", "quotas").drop("_row"), "quotas")

    used = numbered.where("_slots > 0")
    counts = draw_counts(used, shard_blocks, seed)
    number = F.col("_first") + F.col("_index")
    slots = _numbered(counts, "slots", [*_QUOTA, "shard", "_first"]).select(
        (F.col("_block") + permuted(number % F.col("_blocks"), F.col("_blocks"), F.xxhash64("_block", F.lit(seed)))).alias("block"),
        F.expr("(_first + _index) div _blocks").alias("pass"), "shard", F.xxhash64("_block", number, F.lit(-seed)).alias("place"),
        F.when(number == F.col("_whole"), F.col("_rest").cast("long")).alias("_most"))

    known = placed.join(numbered, placed["source"].eqNullSafe(numbered["source"])).drop(numbered["source"])
    longer = "_longer * (_words + 1)"

    def block_of(word: str) -> Column:
        return F.expr(f"if({word} < {longer}, ({word}) div (_words + 1), _longer + ({word} - {longer}) div greatest(_words, 1))")

    inside = known.where("size > 0").withColumn("_at", F.col("_start") - F.col("_from")).withColumn(
        "_own", F.explode(F.sequence(block_of("_at"), block_of("_at + size - 1")))).withColumn(
        "_begin", F.expr("_own * _words + least(_own, _longer) - _at")).select(
        "_row", (F.col("_block") + F.col("_own")).alias("block"), F.greatest("_begin", F.lit(0)).alias("first_word"),
        F.expr("greatest(-_begin, 0)").alias("_skipped"),  # words of the block that earlier documents have
        F.expr("least(_begin + _words + if(_own < _longer, 1, 0), size)").alias("_to"))
    words = F.col("_to") - F.col("first_word")
    pieces = inside.join(slots.hint("merge"), "block").withColumn(  # Spark takes the slots for as few as the rows they are expanded from
        "words", F.when(F.col("_most").isNull(), words).otherwise(F.least(words, F.col("_most") - F.col("_skipped")))).where("words > 0").drop(
        "_to", "_skipped", "_most", "block")
    return Mix(known.select(*rest, "source", "size", "source_size", "target", "_row"), pieces,
               counts.join(used.select("_block", "source"), "_block").select("shard", "source", "slots"))


def taken_words(plan: Mix) -> DataFrame:
    """The documents with `taken`, the words that the mix takes of each; repeats count."""
    taken = plan.pieces.groupBy("_row").agg(F.sum("words").alias("taken"))
    return plan.documents.join(taken, "_row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long")).drop("_row")


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source: str = "source",
                    seed: int = 1) -> DataFrame:
    """The mix as documents: for each document and pass over its source, a row with the words used.

    A document that is used whole keeps its exact text. Others keep their words in order.
    All other columns stay as they are.
    """
    # rows that are equal in all columns may stand for one another
    keyed = docs.withColumn("_key", F.xxhash64(*docs.columns))
    plan = mix(keyed.select(F.col(id_column).alias("_id"), "_key", F.col(source).alias("source"), word_count(text_column).alias("size")),
               "_id", seed=seed)
    used = plan.pieces.groupBy("_row", "pass").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("_used"), F.sum("words").alias("_words"))
    rows = plan.documents.join(used, "_row").select("_id", F.col("_key").alias("_row_key"), F.col("size").alias("_size"), "_used", "_words")
    found = keyed.dropDuplicates([id_column, "_key"]).join(
        rows, F.col(id_column).eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_row_key")))
    words = F.regexp_extract_all(F.col(text_column), F.lit(f"{WORD}[\\x20\\x09-\\x0D]*"), F.lit(0))
    # the words are an element of an array here, so that the text is split once and not for each block
    cut = F.array_join(F.flatten(F.flatten(F.transform(F.array(words), lambda w: F.transform(
        "_used", lambda u: F.slice(w, (u["first_word"] + 1).cast("int"), u["words"].cast("int")))))), "")
    return found.withColumn(text_column, F.when(F.col("_words") == F.col("_size"), F.col(text_column)).otherwise(
        F.btrim(cut, F.lit(SPACES)))).select(*docs.columns)
