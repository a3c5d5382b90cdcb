"""Licence scan: ordered signatures, gated by keywords, with overlapping detections resolved.

A text is lower-cased (A to Z) and reduced to its words, joined by single spaces. Its distinct words
select the signatures whose keyword it contains; only those patterns run. Each match is a detection
with a span of words. Of overlapping detections, one is dropped when its span lies inside that of a
detection of the same or a better priority, so "gnu lesser general public license" is not also
reported as the licences whose names it contains. Everything happens inside the row.

Base phrases are counted in every text and their labels are always reported.

Defined cases: a NULL or blank text has no words and no labels. NULL ids and repeated rows are
scanned like any other row.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.llm.expressions import computed_here
from nightjar.llm.license_signatures import Signature, signatures

# Phrase to label.
BASE_PHRASES: Mapping[str, str] = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Marks the first word of a match. The control character cannot occur in a word.
MARK = "\x01"
# How far a detection of each priority can be trusted.
CONFIDENCE = {1: 1.0, 2: 0.9, 3: 0.6}


def _starts(text: Column, pattern: Column) -> Column:
    """Positions (in words, from 0) at which ``pattern`` matches the space-joined words of ``text``."""
    marked = F.split(F.regexp_replace(text, F.concat(F.lit("(?<= )(?="), pattern, F.lit(" )")), F.lit(MARK)), " ")
    return F.filter(F.transform(marked, lambda w, i: F.when(F.startswith(w, F.lit(MARK)), i - 1)), lambda i: i.isNotNull())


def _detections(text: Column, rule: Column) -> Column:
    """Spans of one signature: ``first`` word, ``last`` word, priority and label of each match."""
    found = F.regexp_extract_all(text, F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )")), F.lit(0))
    marked = F.split(F.regexp_replace(
        text, F.concat(F.lit("(?<= )((?:"), rule["pattern"], F.lit("))(?= )")), F.lit(MARK + "$1")), " ")
    starts = F.filter(F.transform(marked, lambda w, i: F.when(F.startswith(w, F.lit(MARK)), i - 1)), lambda i: i.isNotNull())
    return F.zip_with(starts, found, lambda first, match: F.struct(
        first.alias("first"),
        # Sorted downwards, so that of detections with one start the longest comes first.
        (-(first + F.length(match) - F.length(F.translate(match, " ", "")))).alias("minus_last"),
        rule["priority"].alias("priority"), rule["label"].alias("label")))


def scan_licenses(docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",),
                  rules: Sequence[Signature] | None = None, base: Mapping[str, str] = BASE_PHRASES) -> DataFrame:
    """The columns in ``keep`` with ``n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``score`` is the confidence in the best detection, 0 without any.
    """
    rules = signatures() if rules is None else rules
    kept = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept")
    lowered = F.translate(F.coalesce(F.col(text_col), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    plain = docs.select(kept, F.concat(F.lit(" "), F.trim(F.regexp_replace(lowered, NO_WORD, " ")), F.lit(" ")).alias("words"))

    table = F.array(*[F.struct(F.lit(r.keyword).alias("keyword"), F.lit(r.pattern).alias("pattern"),
                               F.lit(r.priority).alias("priority"), F.lit(r.label).alias("label")) for r in rules])
    keywords = F.array(*[F.lit(k) for k in sorted({r.keyword for r in rules})])
    anything = "(?:" + "|".join(base) + ")"
    gated = plain.select(
        "kept", "words", F.when(F.trim("words") == "", 0).otherwise(
            F.length("words") - F.length(F.translate("words", " ", "")) - 1).cast("long").alias("n_words"),
        F.array_intersect(F.split("words", " "), keywords).alias("present"),
        F.when(F.regexp_like("words", F.lit(f" {anything} ")), _starts(F.col("words"), F.lit(anything))).alias("places"))
    found = gated.select(
        "kept", "n_words", "places",
        F.sort_array(F.array_distinct(F.array_compact(F.array(*[
            F.when(F.contains("words", F.lit(f" {phrase} ")), F.lit(label)) for phrase, label in base.items()])))).alias("base_list"),
        F.when(F.size("present") > 0, F.sort_array(F.flatten(F.transform(
            F.filter(table, lambda r: F.array_contains(F.col("present"), r["keyword"])),
            lambda r: _detections(F.col("words"), r))))).alias("detections"))

    # One pass over the detections in order of their start. For each priority the state holds the
    # furthest last word so far: a later start that ends no further lies inside that detection.
    start = F.struct(F.lit(-1).alias("end1"), F.lit(-1).alias("end2"), F.lit(-1).alias("end3"),
                     F.array().cast("array<string>").alias("labels"), F.lit(9).alias("best"))

    def resolve(state: Column, d: Column) -> Column:
        last = -d["minus_last"]
        inside = ((last <= state["end1"])
                  | ((d["priority"] >= 2) & (last <= state["end2"]))
                  | ((d["priority"] >= 3) & (last <= state["end3"])))
        return F.when(inside, state).otherwise(F.struct(
            *[F.when(d["priority"] == p, F.greatest(state[f"end{p}"], last)).otherwise(state[f"end{p}"]).alias(f"end{p}")
              for p in (1, 2, 3)],
            F.array_union(state["labels"], F.array(d["label"])).alias("labels"),
            F.least(state["best"], d["priority"]).alias("best")))

    resolved = found.withColumn("resolved", computed_here(F.aggregate(F.coalesce(
        F.col("detections"), F.array().cast("array<struct<first:int,minus_last:int,priority:int,label:string>>")), start, resolve)))
    score = F.when(F.size("base_list") > 0, F.lit(1.0))
    for priority, confidence in CONFIDENCE.items():
        score = score.when(F.col("resolved.best") == priority, F.lit(confidence))
    return resolved.select(
        *[F.col(f"kept.`{c}`").alias(c) for c in keep], "n_words",
        F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("base_list", ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union("base_list", F.col("resolved.labels"))), ",").alias("labels"),
        score.otherwise(F.lit(0.0)).alias("score"))
