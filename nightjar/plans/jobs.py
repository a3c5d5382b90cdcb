"""Jobs over a tables folder: ``job(spark, tables_dir)`` returns the job's result as a DataFrame.

Jobs that produce a table's next state write it to a new folder (under ``spark.checkpoint.dir``
unless ``out_dir`` is given) and return a scan of the written copy; the stored inputs are never
overwritten. Report jobs return their DataFrame lazily. The run clock comes from ``plans.clock``.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.operators import catalog, counters, daily, feed, graph, history, quality, recoding, reports
from nightjar.plans import nightly
from nightjar.plans.clock import resolve_run_date, resolve_run_ts
from nightjar.sources.sinks import new_output_folder, write_next_state
from nightjar.sources.tables import Tables


# Counter reconciliation ---------------------------------------------------------------------------

def run_activity_like_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write activity with like_cnt recomputed from live like ids; return the written copy."""
    t = Tables(spark, tables_dir)
    return write_next_state(counters.activity_like_counts(t.activity, t.activity_like), out_dir, "activity")


def run_activity_reply_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write activity with reply_cnt recomputed from live reply ids; return the written copy."""
    t = Tables(spark, tables_dir)
    return write_next_state(counters.activity_reply_counts(t.activity, t.reply), out_dir, "activity")


def run_content_like_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write contents with like_cnt recomputed as distinct live likers; return the written copy."""
    t = Tables(spark, tables_dir)
    return write_next_state(counters.content_like_counts(t.contents, t.content_like), out_dir, "contents")


def run_user_activity_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write users with activity_num recomputed from live activity; return the written copy."""
    t = Tables(spark, tables_dir)
    return write_next_state(counters.user_activity_counts(t.users, t.activity), out_dir, "users")


def run_following_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write users with following_num recomputed from live edges; return the written copy."""
    t = Tables(spark, tables_dir)
    return write_next_state(counters.following_counts(t.users, t.follow), out_dir, "users")


def run_follower_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write users with follower_num recomputed from live edges; return the written copy."""
    t = Tables(spark, tables_dir)
    return write_next_state(counters.follower_counts(t.users, t.follow), out_dir, "users")


def run_counter_drift_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose stored activity, following or follower counts disagree with a recount."""
    t = Tables(spark, tables_dir)
    return quality.counter_drift_users(t.users, t.activity, t.follow)


def run_counter_drift_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities whose stored like or reply counts disagree with a recount."""
    t = Tables(spark, tables_dir)
    return quality.counter_drift_activity(t.activity, t.activity_like, t.reply)


def run_counter_drift_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents whose stored like count disagrees with a recount."""
    t = Tables(spark, tables_dir)
    return quality.counter_drift_contents(t.contents, t.content_like)


def run_live_children_of_deleted_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parents forced to 0 because they are not live, though live children point at them."""
    t = Tables(spark, tables_dir)
    parts = [
        quality.live_children_of_deleted_parents(t.users, "uid", t.activity, counters.USER_ACTIVITY, "activity"),
        quality.live_children_of_deleted_parents(t.activity, "id", t.activity_like, counters.ACTIVITY_LIKES, "activity_like"),
        quality.live_children_of_deleted_parents(t.activity, "id", t.reply, counters.ACTIVITY_REPLIES, "reply"),
        quality.live_children_of_deleted_parents(t.contents, "id", t.content_like, counters.CONTENT_LIKES, "content_like"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Daily state --------------------------------------------------------------------------------------

def run_reset_streaks(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      run_date: str | dt.date | None = None) -> DataFrame:
    """Write users after the nightly streak reset of the run date; return the written copy."""
    t = Tables(spark, tables_dir)
    day = resolve_run_date(spark, run_date)
    return write_next_state(daily.reset_streaks(t.users, t.activity, day), out_dir, "users")


def run_replay_streak_resets(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             first_run_date: str | dt.date | None = None,
                             last_run_date: str | dt.date | None = None) -> DataFrame:
    """Backfill: replay the reset for every night of the month ending at the last run date."""
    t = Tables(spark, tables_dir)
    last = resolve_run_date(spark, last_run_date)
    first = (dt.date.fromisoformat(str(first_run_date)) if first_run_date is not None
             else last - dt.timedelta(days=30))
    return write_next_state(daily.replay_streak_resets(t.users, t.activity, first, last), out_dir, "users")


def run_streak_reset_candidates(spark: SparkSession, tables_dir: str, run_date: str | dt.date | None = None) -> DataFrame:
    """Users whose positive streak the reset of the run date breaks."""
    t = Tables(spark, tables_dir)
    return daily.streak_reset_candidates(t.users, t.activity, resolve_run_date(spark, run_date))


def run_yesterday_active_users(spark: SparkSession, tables_dir: str, run_date: str | dt.date | None = None) -> DataFrame:
    """Users with any activity on the day before the run date (the set that keeps streaks)."""
    t = Tables(spark, tables_dir)
    return daily.yesterday_active_users(t.activity, t.users, resolve_run_date(spark, run_date))


def run_reset_push_fatigue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the push log by an empty table with its schema (written to a new folder)."""
    t = Tables(spark, tables_dir)
    return write_next_state(daily.reset_push_fatigue(t.push_fatigue), out_dir, "push_fatigue")


def run_daily_push_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pushes and distinct push types per user and day, before the log is emptied."""
    return daily.daily_push_counts(Tables(spark, tables_dir).push_fatigue)


# Feed ---------------------------------------------------------------------------------------------

def run_feed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct landed response classified as ok, empty or invalid, with its product count."""
    return feed.classify_responses(Tables(spark, tables_dir).feed_pages)


def run_feed_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the responses that fail the envelope check, unchanged; return the written copy."""
    return write_next_state(feed.quarantine(Tables(spark, tables_dir).feed_pages), out_dir, "feed_quarantine")


def load_feed(spark: SparkSession, feed_pages: DataFrame, out_dir: str | None = None,
              keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame | None, dict]:
    """Validate, quarantine and load one night's responses, or several nights' with ``keep=("run_date",)``.

    Returns (statuses, snapshot, counts per status). The statuses are written first and checked
    with one small aggregate; the snapshot is written only when some response is ok, as a whole
    new table (the previous snapshot is left as it was).
    """
    base = out_dir or new_output_folder(spark, "feed")
    # The bodies are parsed once and reused by the three writes below; if an executor is lost the
    # cached blocks are recomputed from the landed bodies.
    parsed = feed.parse_responses(feed_pages, keep).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        statuses = write_next_state(parsed.select(*keep, "fetch_id", "page_no", "fetched_at", "status", "n_products"),
                                    f"{base}/status")
        counts = {r["status"]: r["n"] for r in statuses.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
        write_next_state(parsed.where(F.col("status") == feed.INVALID)
                         .select(*keep, "fetch_id", "page_no", "fetched_at", "body"), f"{base}/quarantine")
        if not counts.get(feed.OK):
            return statuses, None, counts
        snapshot = write_next_state(feed.products_from_responses(parsed, keep=keep), f"{base}/products")
    finally:
        parsed.unpersist()
    return statuses, snapshot, counts


def run_load_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the night's responses, write status, quarantine and snapshot; return the snapshot."""
    t = Tables(spark, tables_dir)
    _, snapshot, _ = load_feed(spark, t.feed_pages, out_dir)
    if snapshot is None:
        return feed.load_products(t.feed_pages)
    return snapshot


def run_feed_page_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page number: attempts and their outcomes, to spot pages that never came back ok."""
    return feed.page_outcomes(Tables(spark, tables_dir).feed_pages)


def run_feed_repeated_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor codes listed more than once in the night's valid responses."""
    return feed.repeated_products(Tables(spark, tables_dir).feed_pages)


def run_feed_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed field: loaded products and how many lack a readable value."""
    return feed.field_profile(Tables(spark, tables_dir).feed_pages)


def run_feed_type_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded products whose numeric fields cannot be read as numbers, with the raw JSON."""
    return feed.type_errors(Tables(spark, tables_dir).feed_pages)


# Catalog ------------------------------------------------------------------------------------------

def run_delist_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write goods with missing snapshot codes taken off sale; return the written copy."""
    t = Tables(spark, tables_dir)
    return write_next_state(catalog.delist_products(t.goods, t.products), out_dir, "goods")


def run_add_new_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         run_ts: str | dt.datetime | None = None) -> DataFrame:
    """Write goods with the new snapshot products appended; return the written copy."""
    t = Tables(spark, tables_dir)
    ts = resolve_run_ts(spark, run_ts)
    return write_next_state(catalog.add_new_products(t.goods, t.products, ts), out_dir, "goods")


def run_sync_goods(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   run_ts: str | dt.datetime | None = None) -> DataFrame:
    """Write goods delisted and extended with new snapshot codes; return the written copy."""
    t = Tables(spark, tables_dir)
    ts = resolve_run_ts(spark, run_ts)
    return write_next_state(catalog.sync_goods(t.goods, t.products, ts), out_dir, "goods")


def run_goods_codes_missing_from_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog codes the snapshot no longer carries, with row and on-sale counts."""
    t = Tables(spark, tables_dir)
    return catalog.codes_missing_from_snapshot(t.goods, t.products)


def run_duplicate_goods_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog codes stored in two or more rows."""
    return catalog.duplicate_goods_codes(Tables(spark, tables_dir).goods)


def run_duplicate_snapshot_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot codes listed two or more times, with their distinct sale prices."""
    return catalog.duplicate_snapshot_codes(Tables(spark, tables_dir).products)


def run_stale_goods_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes whose catalog prices differ from the snapshot's (never updated by the sync)."""
    t = Tables(spark, tables_dir)
    return catalog.stale_goods_prices(t.goods, t.products)


def run_goods_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code: rows in the catalog, rows in the snapshot, and whether both hold it."""
    t = Tables(spark, tables_dir)
    return catalog.goods_snapshot_diff(t.goods, t.products)


def run_goods_status_summary(spark: SparkSession, tables_dir: str, run_ts: str | dt.datetime | None = None) -> DataFrame:
    """Rows per sale and delete flag after the sync, and how many the sync appended."""
    t = Tables(spark, tables_dir)
    return catalog.goods_status_summary(t.goods, t.products, resolve_run_ts(spark, run_ts))


def run_new_goods_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows the sync will append, per brand."""
    t = Tables(spark, tables_dir)
    return catalog.new_goods_by_brand(t.goods, t.products)


# Data checks --------------------------------------------------------------------------------------

def run_orphan_activity_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likes pointing at activity that does not exist, per missing id."""
    t = Tables(spark, tables_dir)
    return quality.orphans(t.activity_like, "activity_id", t.activity, "id")


def run_orphan_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies pointing at activity that does not exist, per missing id."""
    t = Tables(spark, tables_dir)
    return quality.orphans(t.reply, "activity_id", t.activity, "id")


def run_orphan_content_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content likes pointing at contents that do not exist, per missing id."""
    t = Tables(spark, tables_dir)
    return quality.orphans(t.content_like, "content_id", t.contents, "id")


def run_orphan_activity_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity whose author is not a known user, per unknown uid."""
    t = Tables(spark, tables_dir)
    return quality.orphans(t.activity, "uid", t.users, "uid")


def run_dangling_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live follow pairs whose follower or followed account is unknown."""
    t = Tables(spark, tables_dir)
    return quality.dangling_follows(t.follow, t.users)


def run_duplicate_like_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like ids held by two or more rows, and how many distinct rows they are."""
    return quality.duplicate_like_ids(Tables(spark, tables_dir).activity_like)


def run_duplicate_follow_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow pairs stored two or more times."""
    return quality.duplicate_follow_edges(Tables(spark, tables_dir).follow)


def run_self_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with a live edge to themselves."""
    return quality.self_follows(Tables(spark, tables_dir).follow)


def run_hot_key_report(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of a child table's rows (skew to plan for)."""
    t = Tables(spark, tables_dir)
    totals = {name: t[name].count() for name in dict(quality.HOT_KEY_COLUMNS)}
    parts = [quality.hot_keys(t[name], name, column, min_share, totals[name]) for name, column in quality.HOT_KEY_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_flag_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored spelling of the Y/N flags with its row count."""
    t = Tables(spark, tables_dir)
    parts = [quality.flag_profile(t[name], name, column) for name, column in quality.FLAG_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reports ------------------------------------------------------------------------------------------

def run_daily_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live activity and distinct authors per calendar day."""
    return reports.daily_activity_counts(Tables(spark, tables_dir).activity)


def run_daily_reply_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live replies and distinct repliers per calendar day."""
    return reports.daily_reply_counts(Tables(spark, tables_dir).reply)


def run_daily_like_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live likes and distinct likers per calendar day."""
    return reports.daily_like_counts(Tables(spark, tables_dir).activity_like)


def run_top_liked_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 activities with the most live likes."""
    t = Tables(spark, tables_dir)
    return reports.top_liked_activities(t.activity, t.activity_like)


def run_top_followed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 users with the most followers."""
    t = Tables(spark, tables_dir)
    return reports.top_followed_users(t.users, t.follow)


def run_user_engagement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: recomputed activity, likes and replies received, following and followers."""
    t = Tables(spark, tables_dir)
    return reports.user_engagement_summary(t.users, t.activity, t.activity_like, t.reply, t.follow)


def run_mutual_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of accounts following each other through live edges."""
    return reports.mutual_follows(Tables(spark, tables_dir).follow)


def run_repeat_content_likers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People holding several live likes on the same content."""
    return reports.repeat_content_likers(Tables(spark, tables_dir).content_like)


def run_approx_follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated follower count per user (Theta sketch; exact for small counts)."""
    t = Tables(spark, tables_dir)
    return reports.approx_follower_counts(t.users, t.follow)


def run_approx_content_likers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct live likers per content (Theta sketch)."""
    t = Tables(spark, tables_dir)
    return reports.approx_content_likers(t.contents, t.content_like)


def run_approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors of live activity per day (Theta sketch)."""
    return reports.approx_daily_active_users(Tables(spark, tables_dir).activity)


def run_follower_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of recomputed follower counts over all users."""
    t = Tables(spark, tables_dir)
    return reports.follower_count_quantiles(t.users, t.follow)


def run_follow_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten accounts that each user may want to follow."""
    t = Tables(spark, tables_dir)
    return graph.follow_suggestions(t.users, t.follow)


def run_influence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's influence in the follow graph."""
    t = Tables(spark, tables_dir)
    return graph.influence_rank(t.users, t.follow)


def run_recoded_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog products that the vendor now lists under a new code."""
    t = Tables(spark, tables_dir)
    return recoding.recoded_products(t.goods, t.products)


def run_refresh_goods_details(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              run_ts: str | dt.datetime | None = None) -> DataFrame:
    """Write the catalog with the vendor's current details of the products it already has; return the copy."""
    t = Tables(spark, tables_dir)
    return write_next_state(catalog.refresh_goods_details(t.goods, t.products, resolve_run_ts(spark, run_ts)), out_dir, "goods")


# Landed nights ------------------------------------------------------------------------------------

def run_counter_drift_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed night and stored counter: rows, and those that disagree with a recount."""
    t = Tables(spark, tables_dir)
    return history.counter_drift(t.users_nights, t.posts_nights, t.links_nights)


def run_changed_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counters that changed since the night before, with old and new value."""
    t = Tables(spark, tables_dir)
    return history.changed_counters(t.users_nights, t.posts_nights, t.links_nights)


def run_outdated_prices_since(spark: SparkSession, tables_dir: str, run_date: str | dt.date | None = None) -> DataFrame:
    """Since which night each wrong catalog price has been out of date. ``run_date`` is the night of ``feed_pages``."""
    t = Tables(spark, tables_dir)
    tonight = t.feed_pages.withColumn("run_date", F.lit(resolve_run_date(spark, run_date)))
    return history.outdated_prices(t.goods, t.feed_nights.unionByName(tonight))


def run_unknown_feed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor fields that the product load drops, with their types and counts."""
    return feed.unknown_fields(Tables(spark, tables_dir).feed_pages)


def run_unusual_like_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which an activity or the whole app got unusually many likes."""
    return reports.unusual_like_days(Tables(spark, tables_dir).activity_like)


def run_streak_reset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaks that a past night's reset broke or kept by mistake."""
    t = Tables(spark, tables_dir)
    return history.streak_faults(t.users_nights, t.posts_nights)


def run_vendor_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods during which each vendor product was listed at one pair of prices."""
    return history.price_periods(Tables(spark, tables_dir).feed_nights)


def run_signup_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sign-up week: how many of its users were active in each later week."""
    t = Tables(spark, tables_dir)
    return reports.signup_retention(t.users, t.activity)


def run_replay_goods_nights(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the catalog up to date from several nights' landed feeds; return the written catalog.

    Also writes the requested pages that each night lacks (``missing_pages``) and the rejected bodies.
    """
    t = Tables(spark, tables_dir)
    base = out_dir or new_output_folder(spark, "replay_goods")
    statuses, snapshots, _ = load_feed(spark, t.feed_nights, f"{base}/feed", keep=("run_date",))
    missing = write_next_state(history.missing_pages(statuses, t.feed_requests), f"{base}/missing_pages")
    if snapshots is None:
        return write_next_state(t.goods, f"{base}/goods")
    return write_next_state(history.replay_goods(t.goods, snapshots, t.feed_requests, missing), f"{base}/goods")


# The whole night ----------------------------------------------------------------------------------

def run_nightly_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      run_date: str | dt.date | None = None) -> DataFrame:
    """Write users after one night (streaks, activity, following, followers); return the copy."""
    t = Tables(spark, tables_dir)
    day = resolve_run_date(spark, run_date)
    return write_next_state(nightly.nightly_users(t.users, t.activity, t.follow, day), out_dir, "users")


def run_nightly_activity(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write activity after one night (like and reply counts); return the copy."""
    t = Tables(spark, tables_dir)
    return write_next_state(nightly.nightly_activity(t.activity, t.activity_like, t.reply), out_dir, "activity")


def run_nightly_goods(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      run_ts: str | dt.datetime | None = None) -> DataFrame:
    """Feed -> snapshot -> reconciled catalog. With no ok response nothing is replaced."""
    t = Tables(spark, tables_dir)
    ts = resolve_run_ts(spark, run_ts)
    base = out_dir or new_output_folder(spark, "nightly_goods")
    _, snapshot, _ = load_feed(spark, t.feed_pages, f"{base}/feed")
    if snapshot is None:
        return t.goods
    return write_next_state(catalog.sync_goods(t.goods, snapshot, ts), f"{base}/goods")


def run_nightly_change_report(spark: SparkSession, tables_dir: str, run_date: str | dt.date | None = None,
                              run_ts: str | dt.datetime | None = None) -> DataFrame:
    """Per counter or flag the night rewrites: input rows and how many change."""
    t = Tables(spark, tables_dir)
    day = resolve_run_date(spark, run_date)
    ts = resolve_run_ts(spark, run_ts, day)
    return nightly.change_report(t.users, t.activity, t.activity_like, t.reply, t.contents, t.content_like,
                                 t.follow, t.goods, t.products, day, ts)


def run_nightly_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        run_date: str | dt.date | None = None,
                        run_ts: str | dt.datetime | None = None) -> dict[str, DataFrame]:
    """The whole night as one job: every table the nightly schedule rewrites, each written once,
    plus the change report of the night.

    The feed is validated first. Without an ok response the stored snapshot and catalog are kept
    as they were (nothing is delisted because a fetch failed); the other tables are still refreshed.
    When some page has only invalid responses, or ``feed_requests`` lists a page of this night that never
    landed, new products are added but no sale flag changes, and the change report says so in ``feed_complete``.
    Returns the next state of each table, read back from where it was written.
    """
    t = Tables(spark, tables_dir)
    day = resolve_run_date(spark, run_date)
    ts = resolve_run_ts(spark, run_ts, day)
    base = out_dir or new_output_folder(spark, "nightly")

    def catalog_side() -> dict[str, DataFrame]:
        statuses, snapshot, _ = load_feed(spark, t.feed_pages, f"{base}/feed")
        if snapshot is None:
            return {"products": t.products, "goods": t.goods, "complete": False}
        # A page that never came back would look like discontinued products.
        failed = statuses.groupBy("page_no").agg(F.bool_and(F.col("status") == feed.INVALID).alias("failed")).where("failed")
        complete = failed.isEmpty()
        if complete and (requests := t.find("feed_requests")) is not None:
            complete = history.missing_pages(statuses.withColumn(history.NIGHT, F.lit(day)), requests).isEmpty()
        step = catalog.sync_goods if complete else catalog.add_new_products
        return {"products": snapshot, "goods": write_next_state(step(t.goods, snapshot, ts), f"{base}/goods"),
                "complete": complete}

    steps = {
        "catalog": catalog_side,
        "push_fatigue": lambda: write_next_state(daily.reset_push_fatigue(t.push_fatigue), f"{base}/push_fatigue"),
        "users": lambda: write_next_state(nightly.nightly_users(t.users, t.activity, t.follow, day), f"{base}/users"),
        "activity": lambda: write_next_state(nightly.nightly_activity(t.activity, t.activity_like, t.reply),
                                             f"{base}/activity"),
        "contents": lambda: write_next_state(counters.content_like_counts(t.contents, t.content_like),
                                             f"{base}/contents"),
    }

    def change_report(catalog_out: dict[str, DataFrame], fed: bool, complete: bool) -> DataFrame:
        """What the night changes, per counter or flag, against the snapshot the sync really used."""
        report = nightly.change_report(t.users, t.activity, t.activity_like, t.reply, t.contents, t.content_like,
                                       t.follow, t.goods, catalog_out["products"], day, ts)
        # Without an ok response the catalog is kept as it was; with a page missing, its sale flags are.
        kept = (F.col("table_name") == "goods") & (F.lit(not fed) | (F.lit(not complete) & (F.col("column_name") == "sale_yn")))
        report = report.withColumn("n_changed", F.when(kept, F.lit(0).cast("bigint")).otherwise(F.col("n_changed")))
        report = report.withColumn("feed_complete", F.lit(complete))
        return write_next_state(report, f"{base}/change_report")

    # The rewrites share no output and read only stored inputs, so they are submitted together:
    # Spark schedules their stages side by side and the cluster stays busy across stage boundaries.
    # The change report waits for the catalog step, whose snapshot it compares against.
    with ThreadPoolExecutor(max_workers=len(steps) + 1) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        catalog_out = futures["catalog"].result()
        complete = catalog_out.pop("complete")
        fed = catalog_out["products"] is not t.products
        futures["change_report"] = pool.submit(change_report, catalog_out, fed, complete)
        results = {name: f.result() for name, f in futures.items()}
    out: dict[str, DataFrame] = dict(results.pop("catalog"))
    out.update(results)
    return out
