"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is as long as the corpus. It is cut into slots of equal token count. Slot ``n`` takes the point
``frac(n * golden ratio)`` on the unit line, on which each source owns a stretch as long as its target
share; so every stretch of the schedule, not only the whole, is close to the target weights. After
``CYCLE`` slots the schedule starts over, as often as it takes for slots of at most ``SLOT_WORDS`` words;
its table is therefore equally small for every corpus. A source's slots are ranked, and the slot of rank
``r`` reads block ``r`` of that source's shuffled token stream, starting over at its end. The mixed corpus
is written in this order.

Targets follow the weights, but no source is read more than ``max_passes`` times: what it cannot
take is shared among the others by weight until none is above its limit. A source is read for its
target to the word, so the length of a slot never decides what a small source gives.

The shuffled stream of a source is never sorted in one task: documents are dealt into ``buckets``
by a hash, ordered inside their bucket, and placed by the running total of the buckets before.

Defined cases: a NULL source is a source of its own, ordered last. Documents without words have size
0 and are taken 0 times. Repeated rows are read as separate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GOLDEN = 0.6180339887498949
CYCLE = 1 << 16
SLOT_WORDS = 512
BUCKETS = 1024
MAX_PASSES = 3
# Cells of the unit line by which points find the stretch that holds them.
CELLS = 1024


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and the control characters 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_passes: int = MAX_PASSES) -> DataFrame:
    """``source, source_size`` to ``source, source_size, total, target``: one row per source.

    Weights repeat over the sources in code point order, NULL last. With sources ordered by the
    level (limit / weight) at which they fill up, the sources that reach their limit are a prefix,
    and one running total gives the level that the others share.
    """
    # These windows run over one row per source.
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    limited = (sizes.withColumn("weight", weight)
               .withColumn("total", F.sum("source_size").over(everything))
               .withColumn("limit", F.col("source_size") * F.lit(float(max_passes)))
               .withColumn("fills_at", F.col("limit") / F.col("weight")))
    before = Window.orderBy("fills_at", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("fills_at", F.asc_nulls_last("source")).rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    leveled = limited.withColumn("level", level)
    # The first source that does not fill up at its level sets the level of all that follow.
    shared = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(everything)["level"]
    return (leveled.withColumn("shared", shared)
            .select("source", "source_size", "total",
                    F.least("limit", F.coalesce(F.col("shared") * F.col("weight"), F.col("limit"))).alias("target")))


def schedule(targets: DataFrame, slots: int = CYCLE) -> DataFrame:
    """The order of the mix: ``slot, source, turn``, where ``turn`` ranks the slots of a source from 0."""
    spark = targets.sparkSession
    order = Window.orderBy(F.asc_nulls_last("source"))
    low = F.coalesce(F.sum("target").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)) / F.col("total")
    stretches = (targets.where("target > 0").withColumn("low", low)
                 .withColumn("high", F.coalesce(F.lead("low").over(order), F.lit(1.0)))
                 .select("source", "low", "high", F.explode(F.sequence(
                     F.floor(F.col("low") * CELLS),
                     F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))).alias("cell")))
    points = (spark.range(slots).withColumnRenamed("id", "slot")
              .withColumn("point", F.col("slot") * GOLDEN - F.floor(F.col("slot") * GOLDEN))
              .withColumn("cell", F.floor(F.col("point") * CELLS)))
    hit = points.join(stretches, "cell").where("point >= low and point < high")
    return hit.select("slot", "source",
                      (F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1).alias("turn"))


def _read_streams(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  weights: tuple[int, ...] = (1, 2, 3), max_passes: int = MAX_PASSES, buckets: int = BUCKETS,
                  keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """What the mix reads of each document, where the document starts in its source's stream, and the targets."""
    kept = F.struct(*[F.col(f"`{c}`") for c in keep]) if keep else F.lit(None)
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"),
                        F.xxhash64(F.col(id_col), F.xxhash64(F.col(text_col))).alias("shuffled"), kept.alias("kept"))
    sized = sized.withColumn("bucket", F.pmod("shuffled", F.lit(buckets)))
    per_bucket = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(per_bucket.groupBy("source").agg(F.sum("bucket_size").alias("source_size")),
                             weights, max_passes)
    # Whole words of the target, not whole slots: a slot of a large corpus can hold more than a small source.
    plan = targets.withColumn("read", F.round("target").cast("long"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("offset", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    placed = (offsets.alias("o").join(plan.alias("p"), F.col("o.source").eqNullSafe(F.col("p.source")))
              .select("o.source", "o.bucket", "o.offset", "p.source_size", "p.target", "p.read"))
    inside = (Window.partitionBy("source", "bucket").orderBy("shuffled", "id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    docs_in_order = sized.withColumn("end", F.sum("size").over(inside))
    # The stream is read `passes` whole times and then up to word `rest`.
    start = F.col("offset") + F.col("end") - F.col("size")
    rest = F.expr("coalesce(read % nullif(source_size, 0), 0)") - start
    taken = F.expr("coalesce(read div nullif(source_size, 0), 0)") * F.col("size") + F.greatest(
        F.lit(0), F.least(rest, F.col("size")))
    read = (docs_in_order.alias("d").join(
        placed.alias("q"), F.col("d.source").eqNullSafe(F.col("q.source")) & (F.col("d.bucket") == F.col("q.bucket")))
        .select(F.col("d.id").alias(id_col), F.col("d.source").alias("source"), "size", "source_size",
                F.col("target").cast("double").alias("target"), taken.cast("long").alias("taken"),
                start.alias("start"), "read", *[F.col(f"kept.`{c}`").alias(f"{c}") for c in keep]))
    return read, targets


def _with_slot(reads: DataFrame, targets: DataFrame, passed: Column, cycle: int = CYCLE) -> DataFrame:
    """``reads`` and the slot at which the mix comes to the document after ``passed`` whole readings of its source."""
    order = schedule(targets, cycle)
    turns = order.groupBy("source").agg(F.count(F.lit(1)).alias("turns"))
    cycles = F.greatest(F.lit(1), F.ceil(F.col("total") / (cycle * SLOT_WORDS)))
    plan = (targets.alias("p").join(turns.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")), "left")
            .select("p.source", cycles.alias("cycles"), "t.turns"))
    # One row per source, and one per slot of a cycle: neither grows with the documents.
    ranked = (reads.alias("r").join(F.broadcast(plan.alias("p")), F.col("r.source").eqNullSafe(F.col("p.source")), "left")
              .select("r.*", "p.cycles", "p.turns").withColumn("turn", F.least(
                  F.floor((passed * F.col("source_size") + F.col("start")) / F.nullif("read", F.lit(0)) * F.col("turns") * F.col("cycles")),
                  F.col("turns") * F.col("cycles") - 1)))
    met = ranked.alias("r").join(F.broadcast(order.alias("o")), F.col("r.source").eqNullSafe(F.col("o.source"))
                                 & (F.expr("r.turn % r.turns") == F.col("o.turn")), "left")
    # A source too small for a slot is spread over the mix.
    slot = F.coalesce(F.expr("r.turn div r.turns") * cycle + F.col("o.slot"), F.pmod(F.xxhash64("r.start", "r.source", passed), F.col("r.cycles") * cycle))
    return met.select("r.*", slot.alias("slot")).drop("cycles", "turns", "turn")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One row per document: ``<id>, size, source_size, target, taken, first_slot``.

    ``taken`` counts the words that the mix reads from the document, repeats included, and ``first_slot``
    is where in the schedule it first does so; it is NULL for documents that are left out.
    """
    read, targets = _read_streams(docs.select(F.col(id_col).alias("id"), *[F.col(f"`{c}`").alias(n) for n, c in (
        ("text", options.pop("text_col", "text")), ("source", options.pop("source_col", "source")))]), "id", **options)
    return _with_slot(read, targets, F.lit(0)).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "taken", F.when(F.col("taken") > 0, F.col("slot")).alias("first_slot"))


def repeat_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                     **options) -> DataFrame:
    """The mixed corpus in the order of the schedule: every document as often as the mix reads it, with the input's columns.

    Where the mix stops inside a document (at most once per source), the last copy holds the words
    read, joined by single spaces.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                      F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"))
    mixed, targets = _read_streams(row, keep=("row",), id_col="id", **options)
    copies = mixed.where("taken > 0").select("id", "source", "row", "size", "source_size", "start", "read", F.posexplode(F.expr(
        "transform(sequence(1, cast(ceil(taken / size) as int)), i -> least(size, taken - (i - 1) * size))")).alias("pass", "words"))
    placed = _with_slot(copies, targets, F.col("pass")).repartitionByRange("slot").sortWithinPartitions("slot")
    words = F.regexp_extract_all(F.col(f"row.`{text_col}`"), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    text = F.when(F.col("words") < F.col("size"), F.array_join(F.slice(words, F.lit(1), F.col("words").cast("int")), " "))
    return placed.select(*[
        (F.coalesce(text, F.col(f"row.`{c}`")) if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
