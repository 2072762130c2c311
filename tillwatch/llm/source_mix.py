"""Mixing sources of documents to target weights, by a low-discrepancy schedule.

Time is cut into slots of about equal token counts. Each slot takes the next point of the
golden-ratio sequence and gives itself to the source in whose stretch of [0, 1) the point falls, so
that any run of slots holds the sources close to their shares. The slots of a source are ranked, and
each takes the next block of that source's shuffled documents, starting over when they are used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.llm.batches import free_name
from tillwatch.llm.words import WORD
from tillwatch.plans.workspace import stored

GOLDEN = (5 ** 0.5 - 1) / 2
WEIGHTS, MOST_REPEATS = (5, 2, 1), 3
#: Slots, and words of documents, that one task puts in order at a time.
RUN_ROWS, RUN_WORDS = 50_000, 4_000_000
#: Cells of [0, 1) in which points and the sources' stretches meet.
GRID = 1024


def text_size(text: Column) -> Column:
    """The number of words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def golden_point(i: Column) -> Column:
    """The fractional part of i times the golden ratio, exact enough for 2**40 points."""
    step = 1 << 20
    return F.pmod(F.floor(i / step) * F.lit(step * GOLDEN % 1) + F.pmod(i, F.lit(step)) * F.lit(GOLDEN), F.lit(1.0))


def sums_before(rows: DataFrame, run: Column, order: Sequence[str], value: str, name: str) -> DataFrame:
    """`rows` with the sum of `value` over earlier rows of the same source, in order of `run`, then `order`.

    Runs are summed first, so that no task sees all rows of a large source.
    """
    rows = rows.withColumn("run", run)
    runs = rows.groupBy("source_rank", "run").agg(F.sum(value).alias("run_sum"))
    before = F.coalesce(F.sum("run_sum").over(Window.partitionBy("source_rank").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("source_rank", "run", before.alias("earlier"))
    within = F.coalesce(F.sum(value).over(Window.partitionBy("source_rank", "run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rows.withColumn(name, within).join(runs, ["source_rank", "run"]).withColumn(name, F.col(name) + F.col("earlier")).drop("earlier", "run")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """source_rank, source, source_size, target, and the source's stretch [low, high) of [0, 1).

    Sources in code point order, null last, get the weights in turn. What a source can't take beyond
    `most_repeats` times its size goes to the others by weight. Sources fill up in order of size over
    weight, so with them sorted that way a running sum finds each level: no loop is needed.
    """
    everything = Window.partitionBy(F.lit(0))  # one row per source
    ranked = everything.orderBy(F.col("source").isNull(), F.encode(F.coalesce("source", F.lit("")), "UTF-8"))
    turn = F.pmod(F.row_number().over(ranked) - 1, F.lit(len(weights))) + 1
    out = sizes.withColumn("source_rank", F.row_number().over(ranked)).withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int")))
    out = out.withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
    by_level = everything.orderBy(F.col("most") / F.col("weight"), "source_rank")
    earlier, later = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    # The level (words per weight) if all earlier sources are full and this and later ones aren't.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    out = out.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("most"))
    final = F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), F.col("source_rank"), F.col("level")))).over(everything)["level"]
    out = out.withColumn("target", F.least("most", F.coalesce(final * F.col("weight"), "most")))
    total, upto = F.sum("target").over(everything), F.sum("target").over(everything.orderBy("source_rank"))
    out = out.withColumn("high", upto / total).withColumn("low", (upto - F.col("target")) / total)
    return out.select("source_rank", "source", "source_size", "target", "low", "high")


def cells(low: Column, high: Column, width: int) -> Column:
    """The numbers of the cells of `width` that [low, high) touches."""
    return F.explode(F.sequence(F.floor(low / width), F.floor((high - 1) / width)))


def slot_blocks(spark: SparkSession, targets: DataFrame, n_slots: int, block_words: int) -> DataFrame:
    """slot, source_rank, and the words [low, high) of the source that the slot takes, in one pass over it."""
    stretches = targets.where("target > 0").select("source_rank", "source_size", "target", "low", "high")
    share = 1 / GRID
    by_cell = stretches.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / share), F.floor(F.col("high") / share))))
    points = spark.range(n_slots).withColumn("point", golden_point(F.col("id") + 1)).withColumn("cell", F.floor(F.col("point") / share))
    slots = points.join(by_cell, "cell").where("point >= low and point < high").select(F.col("id").alias("slot"), "source_rank")
    # One opening slot for each source, so that none is left out.
    slots = slots.union(stretches.select(-F.col("source_rank").cast("long"), "source_rank")).withColumn("one", F.lit(1))
    slots = sums_before(slots, F.floor(F.col("slot") / RUN_ROWS), ["slot"], "one", "rank")
    counts = slots.groupBy("source_rank").agg(F.count(F.lit(1)).alias("n"))
    slots = slots.join(counts.join(stretches, "source_rank"), "source_rank")
    edge = lambda k: F.round(k * (F.col("target") / F.col("n"))).cast("long")
    slots = slots.select("slot", "source_rank", "source_size", edge(F.col("rank")).alias("from"), edge(F.col("rank") + 1).alias("to")).where("to > from")
    # A block may run over the end of the source, into its next pass.
    slots = slots.withColumn("pass", F.explode(F.sequence(F.floor(F.col("from") / F.col("source_size")), F.floor((F.col("to") - 1) / F.col("source_size")))))
    start = F.col("pass") * F.col("source_size")
    return slots.select("slot", "pass", "source_rank", F.greatest(F.col("from") - start, F.lit(0)).alias("low"), F.least(F.col("to") - start, "source_size").alias("high"))


def sized_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: float = MOST_REPEATS) -> tuple[DataFrame, DataFrame]:
    """(row, doc_id, shuffled, size, source_rank, source_size, target) of each document, and the sources' targets.

    `shuffled` hashes id and text, so a document's place in its source doesn't follow from how tables are split.
    """
    docs = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id"), F.xxhash64("doc_id", "text").alias("shuffled"), F.col("source").cast("string").alias("source"), text_size(F.col("text")).alias("size")), "document-sizes")
    targets = stored(source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats), "source-targets")
    sized = docs.join(targets.withColumnRenamed("source", "of"), docs["source"].eqNullSafe(F.col("of")))
    return sized.select("row", "doc_id", "shuffled", "size", "source_rank", "source_size", "target"), targets


def mix_schedule(sized: DataFrame, targets: DataFrame, block_words: int = 2048, seed: int = 0) -> DataFrame:
    """The mixed corpus: a row for each part of a document in a slot.

    Columns: slot, pass, at (position in the pass), row, doc_id, skip (words of the document before
    the part) and words. Sorted by slot, pass and at, these parts are the corpus. Documents without
    words are never in it. `block_words` is about the size of a slot's block; those of one source are
    equally large.
    """
    sums = targets.agg(F.sum("target"), F.sum("source_size")).first()
    n_slots, runs = int((sums[0] or 0) // block_words), int(sums[1] or 0) // RUN_WORDS + 1
    slots = slot_blocks(sized.sparkSession, targets, n_slots, block_words)
    order = sized.where("size > 0").withColumn("at_random", F.xxhash64(F.lit(seed), "shuffled"))
    placed = sums_before(order, F.pmod("at_random", F.lit(runs)), ["at_random", "row"], "size", "begins").withColumn("ends", F.col("begins") + F.col("size"))

    placed = placed.select("source_rank", "row", "doc_id", "begins", "ends", cells(F.col("begins"), F.col("ends"), block_words).alias("cell"))
    slots = slots.select("*", cells(F.col("low"), F.col("high"), block_words).alias("cell"))
    start, end = F.greatest("begins", "low", F.col("cell") * block_words), F.least("ends", "high", (F.col("cell") + 1) * block_words)
    parts = slots.join(placed, ["source_rank", "cell"]).where(end > start)
    return parts.select("slot", "pass", start.alias("at"), "row", "doc_id", (start - F.col("begins")).alias("skip"), (end - start).alias("words"))


def document_shares(docs: DataFrame, **options) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken (words in the mix, repeats counted).

    Null texts have size 0; texts without words are never taken. Repeated rows count as documents of
    their own. Other columns are ignored. An empty table gives an empty result.
    """
    sized, targets = sized_documents(docs)
    taken = mix_schedule(sized, targets, **options).groupBy("row").agg(F.sum("words").alias("taken"))
    return sized.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, with their own columns.

    A document that the mix cuts counts if at least half of it is taken. Documents that share a
    doc_id are taken equally often.
    """
    own, times, time = (free_name(docs, x) for x in ("id", "times", "time"))
    shares = document_shares(docs).groupBy(F.col("doc_id").alias(own)).agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias(times))
    mixed = docs.join(shares.where(F.col(times) > 0), docs["doc_id"].eqNullSafe(F.col(own)))
    return mixed.withColumn(time, F.explode(F.sequence(F.lit(1), times))).drop(own, times, time)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the mix of all sources takes."""
    return document_shares(spark.read.parquet(f"{data_dir}/documents.parquet"))
