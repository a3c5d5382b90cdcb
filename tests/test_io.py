"""Writing next states, landed feed files and the guard that keeps a bad feed from replacing tables."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from nightjar import schemas
from nightjar.plans import jobs
from nightjar.sources.feed import read_landed_bodies
from nightjar.sources.sinks import write_next_state
from tests.compare import normalise


def test_refuses_to_write_over_an_input(spark, scratch):
    src = os.path.join(scratch, "users.parquet")
    spark.createDataFrame([(1, "N")], "uid long, del_yn string").write.parquet(src)
    df = spark.read.parquet(src)
    with pytest.raises(AnalysisException):
        write_next_state(df, src)
    assert spark.read.parquet(src).count() == 1


def test_rerun_gives_the_same_table_in_a_new_folder(spark, sf001):
    first = jobs.run_nightly_users(spark, sf001)
    second = jobs.run_nightly_users(spark, sf001)
    assert first.inputFiles() != second.inputFiles()
    assert normalise(first.collect()) == normalise(second.collect())


def _copy_tables(spark, src, dst, feed_rows):
    for name in ("goods", "products"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(os.path.join(dst, f"{name}.parquet"))
    spark.createDataFrame(feed_rows, schemas.FEED_PAGES).write.parquet(os.path.join(dst, "feed_pages.parquet"))


def test_nightly_goods_leaves_goods_alone_without_an_ok_response(spark, sf001, scratch):
    tables = os.path.join(scratch, "tables")
    # Made-up failed responses for the test.
    bad = [(1, dt.datetime(2027, 1, 1, 1, 0), 1, '{"code":"E9999","result":null}'),
           (2, dt.datetime(2027, 1, 1, 1, 5), 2, '{"code":"0000","result":{"goodsList":[]}}')]
    _copy_tables(spark, sf001, tables, bad)
    out = os.path.join(scratch, "out")
    result = jobs.run_nightly_goods(spark, tables, out)
    goods = spark.read.parquet(os.path.join(tables, "goods.parquet"))
    assert normalise(result.collect()) == normalise(goods.collect())
    assert not os.path.exists(os.path.join(out, "feed", "products"))
    statuses = {r["fetch_id"]: r["status"] for r in spark.read.parquet(os.path.join(out, "feed", "status")).collect()}
    assert statuses == {1: "invalid", 2: "empty"}
    assert spark.read.parquet(os.path.join(out, "feed", "quarantine")).count() == 1


def test_read_landed_bodies(spark, scratch):
    folder = os.path.join(scratch, "landed")
    os.makedirs(folder)
    # Made-up landed responses: one per page, named <fetch_id>-<page_no>.json.
    bodies = {"7-1.json": '{"code":"0000","result":{"goodsList":[{"goodsCode":"A"}]}}\n',
              "8-2.json": '{"code": "0000",\n "result": {"goodsList": []}}'}
    for name, body in bodies.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(body)
    rows = {r["fetch_id"]: r for r in read_landed_bodies(spark, folder).collect()}
    assert set(rows) == {7, 8}
    assert rows[8]["page_no"] == 2 and rows[8]["body"] == bodies["8-2.json"]
    assert isinstance(rows[7]["fetched_at"], dt.datetime)


def test_nightly_refresh_equals_the_single_jobs(spark, sf001, scratch):
    night = jobs.run_nightly_refresh(spark, sf001, os.path.join(scratch, "night"))
    assert set(night) == {"products", "goods", "push_fatigue", "users", "activity", "contents", "change_report"}
    pairs = {
        "users": jobs.run_nightly_users(spark, sf001),
        "activity": jobs.run_nightly_activity(spark, sf001),
        "contents": jobs.run_content_like_counts(spark, sf001),
        "products": jobs.run_load_products(spark, sf001),
    }
    for name, single in pairs.items():
        assert normalise(night[name].collect()) == normalise(single.collect()), name
    assert night["push_fatigue"].count() == 0
    from nightjar.operators import catalog
    from nightjar.plans import nightly
    from nightjar.sources.tables import Tables

    t = Tables(spark, sf001)
    report = nightly.change_report(t.users, t.activity, t.activity_like, t.reply, t.contents, t.content_like,
                                   t.follow, t.goods, night["products"], "2027-01-01", "2027-01-01 02:30:00")
    # Some pages of this night never came back: products are added, but none goes off sale.
    added = catalog.add_new_products(t.goods, night["products"], "2027-01-01 02:30:00")
    assert normalise(night["goods"].collect()) == normalise(added.collect())
    want = [(*r[:3], 0 if r[:2] == ("goods", "sale_yn") else r[3], False) for r in report.collect()]
    assert normalise(night["change_report"].collect()) == normalise(want)


def test_command_line_job(spark, sf001, scratch, capsys):
    from nightjar.__main__ import main

    out = os.path.join(scratch, "drift")
    assert main(["job", "counter_drift_contents", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["id", "stored_like_cnt", "like_cnt"]


def test_run_clock_sources(spark, sf001):
    import datetime as dt

    from nightjar.plans.clock import RUN_DATE_KEY, resolve_run_date, resolve_run_ts

    assert resolve_run_date(spark, "2026-12-15") == dt.date(2026, 12, 15)
    before = spark.conf.get(RUN_DATE_KEY)
    try:
        spark.conf.set(RUN_DATE_KEY, "2026-12-20")
        assert resolve_run_date(spark) == dt.date(2026, 12, 20)
        assert resolve_run_ts(spark) == dt.datetime(2026, 12, 20, 2, 30)
        spark.conf.set(RUN_DATE_KEY, "")
        for resolve in (resolve_run_date, resolve_run_ts):
            with pytest.raises(ValueError):
                resolve(spark)
    finally:
        spark.conf.set(RUN_DATE_KEY, before)


def test_streak_reset_does_not_read_the_feed(spark, sf001, scratch):
    tables = os.path.join(scratch, "tables")
    for name in ("users", "activity"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(os.path.join(tables, f"{name}.parquet"))
    alone = jobs.run_reset_streaks(spark, tables, run_date="2027-01-01")
    assert normalise(alone.collect()) == normalise(jobs.run_reset_streaks(spark, sf001, run_date="2027-01-01").collect())


def test_added_products_are_stored_with_the_catalog(spark, sf001, scratch):
    jobs.run_add_new_products(spark, sf001, os.path.join(scratch, "goods"), "2027-01-01 02:30:00")
    stored = spark.read.parquet(os.path.join(scratch, "goods"))
    assert stored.count() > spark.read.parquet(os.path.join(sf001, "goods.parquet")).count()


def test_nightly_refresh_without_an_ok_response_keeps_the_catalog(spark, sf001, scratch):
    tables = os.path.join(scratch, "tables")
    for name in ("users", "activity", "activity_like", "reply", "contents", "content_like", "follow",
                 "push_fatigue", "goods", "products"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(os.path.join(tables, f"{name}.parquet"))
    # A made-up failed response for the test.
    bad = [(1, dt.datetime(2027, 1, 1, 1, 0), 1, '{"code":"E9999","result":null}')]
    spark.createDataFrame(bad, schemas.FEED_PAGES).write.parquet(os.path.join(tables, "feed_pages.parquet"))
    night = jobs.run_nightly_refresh(spark, tables, os.path.join(scratch, "night"))
    goods = spark.read.parquet(os.path.join(tables, "goods.parquet"))
    assert normalise(night["goods"].collect()) == normalise(goods.collect())
    changed = {(r["table_name"], r["column_name"]): r["n_changed"] for r in night["change_report"].collect()}
    assert changed[("goods", "sale_yn")] == 0 and changed[("goods", "inserted")] == 0
    assert changed[("users", "continue_num")] > 0


def test_nightly_refresh_takes_nothing_off_sale_while_a_requested_page_is_missing(spark, sf001, scratch):
    # Made-up responses and requests for the test: the second page was asked for and never landed.
    landed = [(1, dt.datetime(2027, 1, 1, 1, 0), 1, '{"code":"0000","result":{"goodsList":[{"goodsCode":"new"}]}}')]
    for last_page in (1, 2):
        tables = os.path.join(scratch, f"tables-{last_page}")
        for name in ("users", "activity", "activity_like", "reply", "contents", "content_like", "follow", "push_fatigue"):
            spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).limit(5).write.parquet(os.path.join(tables, f"{name}.parquet"))
        _copy_tables(spark, sf001, tables, landed)
        requests = [(p, p, dt.date(2027, 1, 1)) for p in range(1, last_page + 1)] + [(9, 9, dt.date(2026, 12, 31))]
        spark.createDataFrame(requests, "request_id long, page_no long, run_date date").write.parquet(
            os.path.join(tables, "feed_requests.parquet"))
        night = jobs.run_nightly_refresh(spark, tables, os.path.join(scratch, f"night-{last_page}"))
        on_sale = night["goods"].where("sale_yn = 'Y' and goods_code is not null").count()
        assert (on_sale > 0) == (last_page == 2)
        assert {r["feed_complete"] for r in night["change_report"].collect()} == {last_page == 1}
        assert night["goods"].where("goods_code = 'new'").count() == 1
