"""The follow graph beyond plain counts: whom to follow next, and who is influential.

An edge is a distinct pair of accounts with a live follow between them; following oneself is no edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions import is_live
from nightjar.operators.counters import live_pairs
from nightjar.sources.sinks import new_output_folder, write_next_state

DAMPING = 0.85


def follow_edges(follow: DataFrame) -> DataFrame:
    """Distinct ``uid, following_uid`` pairs of live follows between two different accounts."""
    return live_pairs(follow, "uid", "following_uid").where("uid <> following_uid")


def follow_suggestions(users: DataFrame, follow: DataFrame, most: int = 10) -> DataFrame:
    """Per live user, the live accounts that most of those they follow also follow: ``uid, rnk, suggested_uid, n_common``.

    Each account in between joins its followers with those it follows. Accounts that can be neither asked
    nor suggested leave before that join, and its pairs are counted before they are shuffled. Ties go to
    the account with more followers, then to the smaller uid.
    """
    edges = follow_edges(follow)
    live = users.where(is_live("del_yn")).select(F.col("uid").alias("live_uid"))
    followers = edges.groupBy(F.col("following_uid").alias("suggested_uid")).agg(F.count(F.lit(1)).alias("n_followers"))
    reachable = followers.join(live, F.col("suggested_uid") == F.col("live_uid"), "left_semi")
    onward = (edges.select(F.col("uid").alias("via"), F.col("following_uid").alias("suggested_uid"))
              .join(reachable, "suggested_uid"))
    asked = edges.join(live, F.col("uid") == F.col("live_uid"), "left_semi").select("uid", F.col("following_uid").alias("via"))
    common = (asked.join(onward, "via").where("uid <> suggested_uid").groupBy("uid", "suggested_uid", "n_followers")
              .agg(F.count(F.lit(1)).alias("n_common")))
    known = edges.select("uid", F.col("following_uid").alias("suggested_uid"))
    best = Window.partitionBy("uid").orderBy(F.desc("n_common"), F.desc("n_followers"), "suggested_uid")
    return (common.join(known, ["uid", "suggested_uid"], "left_anti").withColumn("rnk", F.row_number().over(best))
            .where(F.col("rnk") <= most).select("uid", "rnk", "suggested_uid", "n_common"))


def influence_rank(users: DataFrame, follow: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """``uid, influence``: 0.15, plus 0.85 times what the followers pass on, each an equal share to everyone they follow.

    Accounts that follow nobody pass theirs on to all users alike, so influence averages 1.

    Every round passes on only what the round before added. These additions are never negative, so if
    none of them shrinks by more than a factor ``low`` or less than a factor ``high`` in a round, the same
    holds for all later rounds. What is still to come then lies between two geometric series, and the
    rounds end once these are within ``tolerance`` of each other for every user. Each round is written to the
    shared folder; only a few numbers per round reach Spark's driver. Whom an account follows is one row, so a
    round moves each edge as one number and, once added up per task, the share that it passes on.
    """
    spark = users.sparkSession
    base = new_output_folder(spark, "influence")
    people = users.select("uid")
    named = (follow_edges(follow).join(people, "uid", "left_semi")
             .join(people.withColumnRenamed("uid", "following_uid"), "following_uid", "left_semi"))
    followed = write_next_state(named.groupBy("uid").agg(F.collect_list("following_uid").alias("follows")), f"{base}/followed")
    state = write_next_state(
        people.join(followed.select("uid", F.lit(True).alias("follows")), "uid", "left")
        .select("uid", F.col("follows").isNull().alias("follows_none"), F.lit(1 - DAMPING).alias("influence"),
                F.lit(1 - DAMPING).alias("added")), f"{base}/round-0")
    n = state.count()
    if n == 0:
        return state.select("uid", "influence")
    spread, number = state.agg(F.sum(F.when(F.col("follows_none"), F.col("added")))).first()[0] or 0.0, 0
    while True:
        number += 1
        passed = (followed.join(state.select("uid", "added"), "uid")
                  .select(F.explode("follows").alias("uid"), (F.col("added") / F.size("follows")).alias("share"))
                  .groupBy("uid").agg(F.sum("share").alias("passed")))
        new = DAMPING * (F.coalesce("passed", F.lit(0.0)) + spread / n)
        state = write_next_state(
            state.drop("before").withColumnRenamed("added", "before").join(passed, "uid", "left").withColumn("added", new)
            .select("uid", "follows_none", (F.col("influence") + F.col("added")).alias("influence"), "added", "before"), f"{base}/round-{number}")
        ratio = F.when(F.col("before") > 0, F.col("added") / F.col("before")).when(F.col("added") > 0, F.lit(float("inf")))
        low, high, spread, total, most = state.agg(
            F.coalesce(F.min(ratio), F.lit(0.0)), F.coalesce(F.max(ratio), F.lit(0.0)),
            F.coalesce(F.sum(F.when(F.col("follows_none"), F.col("added"))), F.lit(0.0)), F.sum("added"),
            F.max(F.col("added") / F.col("influence"))).first()
        if high < 1:
            least, largest = low / (1 - low), high / (1 - high)
            if (largest - least) / 2 * most <= tolerance / 2:
                return state.select("uid", (F.col("influence") + F.col("added") * (least + largest) / 2).alias("influence"))
        # All that is still to come may go to one user at worst.
        if total * DAMPING / (1 - DAMPING) <= tolerance / 2 * (1 - DAMPING):
            return state.select("uid", "influence")


FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT uid AS u, following_uid AS v FROM follow WHERE del_yn = 'N' AND uid <> following_uid),
live AS (SELECT uid FROM users WHERE del_yn = 'N'),
c AS (SELECT a.u, b.v AS c, count(*) AS n FROM e a JOIN e b ON a.v = b.u WHERE a.u <> b.v
      AND a.u IN (SELECT uid FROM live) AND b.v IN (SELECT uid FROM live) GROUP BY a.u, b.v),
r AS (SELECT u, c, n, row_number() OVER (PARTITION BY u ORDER BY n DESC, (SELECT count(*) FROM e WHERE e.v = c.c) DESC, c) AS rnk
      FROM c WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.u = c.u AND e.v = c.c))
SELECT u AS uid, rnk, c AS suggested_uid, n AS n_common FROM r WHERE rnk <= 10
"""
