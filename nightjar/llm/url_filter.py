"""URL filtering with fixed rules and a tree of path templates.

Rules (host and path prefix) decide where they fit; the longest wins. All other urls are judged by
the path templates of their host. The verdicts of the rules are the labels: a template's purity is the
share of blocked pages among its labelled ones, smoothed towards one half by ``PRIOR_PAGES`` pages.
It is rejected when its purity reaches ``reject_at``, so a template without labels never is.

Segments that vary (numbers and hashes) become the wildcard ``*``. A branch of a host's tree, such as all
of ``/en/``, is also merged with its siblings, and its name becomes ``*``, where the pages below are alike:
at least half of the paths below it also stand below siblings, ``LEAST_SHARED`` times or more in all. Only
paths that name something count, as ``/*`` stands below almost every branch. A template without labels
takes those of the siblings that share its branch's paths, from the deepest branch for which there are any.
So a mirror of a blocked branch is blocked too, and a branch that only stands beside it is not. How many
siblings a branch has does not matter.

Nodes are counted over distinct paths, so a host with a third of all pages is spread over its paths.

Defined cases: a url that is NULL or has no ``://`` has an empty host and path and fits no rule; it is
judged like any other template. Repeated rows are judged alike and count as often as they occur.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIOR_PAGES = 10.0
LEAST_SHARED = 3
REJECT_AT = 0.8
# Segments that name a single page: numbers, long hexadecimal strings, either with an ending.
VARIABLE = r"(?<=/)(?:\d+|[0-9a-fA-F-]{16,})(?:\.[A-Za-z0-9]{1,5})?(?=/|$)"


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a url, both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def match_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """A struct ``rule, verdict`` of the longest rule that fits, else NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def path_templates(paths: DataFrame, least_shared: int = LEAST_SHARED) -> DataFrame:
    """Distinct ``host, shape`` with their counts ``labelled, blocked`` to ``host, shape, template, labelled, blocked``.

    The counts returned are those that judge the template: its own or, without any, those of a merged branch.
    """
    nodes = paths.select("host", "shape", "labelled", "blocked", F.posexplode(F.split("shape", "/")).alias("depth", "segment"))
    parent = F.expr("substring_index(shape, '/', depth)")
    below = F.substring("shape", F.length(parent) + F.length("segment") + 2, F.length("shape"))
    nodes = nodes.select("*", F.xxhash64("host", "depth", parent).alias("parent"), below.alias("below"))
    # Every row is another sibling with this path below it.
    named = nodes.where((F.col("segment") != "") & F.rlike("below", F.lit("[^/*]"))).select(
        "parent", "segment", F.xxhash64("below").alias("below"), "labelled", "blocked")
    shared = named.groupBy("parent", "below").agg(
        F.count(F.lit(1)).alias("holders"), F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    branches = (named.join(shared, ["parent", "below"]).groupBy("parent", "segment")
                .agg(F.count(F.lit(1)).alias("paths"), F.count_if(F.col("holders") > 1).alias("common"),
                     F.sum(F.col("holders") - 1).alias("times"), F.sum("all_labelled").alias("near_labelled"),
                     F.sum("all_blocked").alias("near_blocked"))
                .where((F.col("common") * 2 >= F.col("paths")) & (F.col("times") >= least_shared))
                .select("parent", "segment", "near_labelled", "near_blocked"))
    merged = F.col("near_labelled").isNotNull()
    # One group holds the segments of one path.
    parts = F.sort_array(F.collect_list(F.struct("depth", F.when(merged, "*").otherwise(F.col("segment")).alias("segment"))))
    near = F.max(F.when(F.col("near_labelled") > 0, F.struct("depth", "near_labelled", "near_blocked")))
    found = (nodes.join(branches, ["parent", "segment"], "left").groupBy("host", "shape")
             .agg(parts.alias("parts"), near.alias("near"), F.first("labelled").alias("labelled"), F.first("blocked").alias("blocked")))
    borrow = (F.col("labelled") == 0) & F.col("near").isNotNull()
    return found.select("host", "shape", F.array_join("parts.segment", "/").alias("template"),
                        F.when(borrow, F.col("near.near_labelled")).otherwise(F.col("labelled")).alias("labelled"),
                        F.when(borrow, F.col("near.near_blocked")).otherwise(F.col("blocked")).alias("blocked"))


def filter_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: Sequence[Rule] = RULES,
                prior: float = PRIOR_PAGES, reject_at: float = REJECT_AT) -> DataFrame:
    """One row per page: ``<id>, host, path, rule, verdict, template, purity``."""
    host, path = split_url(F.col(url_col))
    split = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    ruled = split.withColumn("match", match_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "shape", F.regexp_replace("path", VARIABLE, "*"))
    blocked = F.when(F.col("match.verdict") == "block", 1)
    shapes = ruled.groupBy("host", "shape").agg(F.count("match").alias("labelled"), F.count(blocked).alias("blocked"))
    judged = path_templates(shapes).select(
        "host", "shape", "template", ((F.col("blocked") + prior / 2) / (F.col("labelled") + prior)).alias("purity"))
    return ruled.join(judged, ["host", "shape"], "left").select(
        F.col("id").alias(id_col), "host", "path", "match.rule",
        F.coalesce("match.verdict", F.when(F.col("purity") >= reject_at, "block").otherwise("allow")).alias("verdict"),
        "template", "purity")
