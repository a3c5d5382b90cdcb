"""Exact de-duplication by merging sorted runs of text digests in a tree.

Every row is reduced to a digest record (SHA-256, byte length, id). The records are dealt into
``runs`` runs; within a run, records of one text collapse to one record that keeps the winning id
and the number of rows behind it. Runs are then merged ``fan_in`` at a time until one is left. Each
merge sorts by digest, so equal digests meet side by side, at most ``fan_in`` of them: a text that
fills a third of the corpus never gathers in one task. Texts themselves are never shuffled to find
the copies.

Defined cases: a NULL text equals the empty text. A NULL id loses to any other id. Rows that repeat
both id and text are one document listed twice and share its flag; ``drop_copies`` leaves one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUNS = 64
FAN_IN = 8


def _digest(text: Column) -> list[Column]:
    whole = F.coalesce(text, F.lit(""))
    return [F.sha2(whole, 256).alias("digest"), F.octet_length(whole).alias("bytes")]


def _records(docs: DataFrame, id_col: str, text_col: str, runs: int) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), *_digest(F.col(text_col)),
                       F.pmod(F.xxhash64(F.col(id_col)), F.lit(runs)).cast("int").alias("run"))


def merge_runs(records: DataFrame, runs: int, fan_in: int = FAN_IN) -> DataFrame:
    """One record per distinct text: ``digest, bytes, keep_id, group_size, keep_rows``.

    ``keep_rows`` is how many rows carry the winning id itself (more than one if a row is repeated).
    """
    merged = (records.groupBy("run", "digest", "bytes", "id").agg(F.count(F.lit(1)).alias("rows"))
              .groupBy("run", "digest", "bytes")
              .agg(F.max(F.struct("id", "rows")).alias("top"), F.sum("rows").alias("group_size"))
              .select("run", "digest", "bytes", F.col("top.id").alias("keep_id"), "group_size",
                      F.col("top.rows").alias("keep_rows")))
    while runs > 1:
        runs = -(-runs // fan_in)
        group = Window.partitionBy("run", "digest", "bytes")
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                  .withColumn("place", F.row_number().over(group.orderBy(F.desc_nulls_last("keep_id"))))
                  .withColumn("group_size", F.sum("group_size").over(group))
                  .where("place = 1").drop("place"))
    return merged.drop("run")


def _copied(records: DataFrame, runs: int, fan_in: int) -> DataFrame:
    """Texts with more than one row, listed once per run that holds them.

    Documents look their group up by (run, digest), so a hot text's rows stay spread over the runs.
    """
    groups = merge_runs(records, runs, fan_in).where("group_size > 1")
    return groups.select("*", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", runs: int = RUNS,
                fan_in: int = FAN_IN) -> DataFrame:
    """One row per input row: ``<id>, keep_id, group_size, kept, text_sha256``; the largest id is kept."""
    records = _records(docs, id_col, text_col, runs)
    found = records.join(_copied(records, runs, fan_in), ["run", "digest", "bytes"], "left")
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), F.col("digest").alias("text_sha256"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", runs: int = RUNS,
                fan_in: int = FAN_IN) -> DataFrame:
    """Whole rows with their group: ``row`` (a struct of the input's columns), ``id, digest, bytes``.

    ``keep_id, group_size, keep_rows`` are NULL for texts that occur once.
    """
    records = _records(docs, id_col, text_col, runs)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = docs.select(row, F.col(id_col).alias("id"), *_digest(F.col(text_col)),
                        F.pmod(F.xxhash64(F.col(id_col)), F.lit(runs)).cast("int").alias("run"))
    # The table of copies grows with the input, so it is never sent to all tasks.
    return keyed.join(_copied(records, runs, fan_in).hint("merge"), ["run", "digest", "bytes"], "left").drop("run")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", runs: int = RUNS,
                fan_in: int = FAN_IN) -> DataFrame:
    """The input without copies: for each distinct text one row, that with the largest id, all columns."""
    found = (mark_copies(docs, id_col, text_col, runs, fan_in)
             .where(F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))))
    once = found.where("coalesce(keep_rows, 1) = 1").select("row")
    repeated = (found.where("keep_rows > 1").groupBy("id", "digest", "bytes")
                .agg(F.first("row").alias("row")).select("row"))
    return once.union(repeated).select("row.*")
