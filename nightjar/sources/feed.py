"""Landed feed responses.

The vendor feed is fetched once per page by an orchestrator and each response body is landed as a
file. Spark then reads the landed copy, so a task retry never calls the vendor twice and every
later step sees the same bodies.
"""

from __future__ import annotations

import datetime as dt
import importlib
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from nightjar.schemas import FEED_PAGES

# Fetch times are wall-clock times of the business.
BUSINESS_ZONE = "Asia/Seoul"


def read_landed_bodies(spark: SparkSession, folder: str, pattern: str = "*.json", zone: str = BUSINESS_ZONE) -> DataFrame:
    """One row per landed response file: ``fetch_id``, ``fetched_at``, ``page_no``, ``body``.

    Files are named ``<fetch_id>-<page_no>.json``; the file's modification time is the fetch
    time, as a clock in ``zone`` shows it.
    Each file is read whole (``wholetext``), so a body of any size stays one row.
    """
    raw = (spark.read.option("pathGlobFilter", pattern).text(folder, wholetext=True)
           .select(F.col("value").alias("body"), F.col("_metadata.file_name").alias("_name"),
                   F.col("_metadata.file_modification_time").alias("_mtime")))
    stem = F.regexp_extract("_name", r"^(\d+)-(\d+)\.", 1)
    page = F.regexp_extract("_name", r"^(\d+)-(\d+)\.", 2)
    return raw.select(
        stem.try_cast("bigint").alias("fetch_id"),
        F.convert_timezone(F.current_timezone(), F.lit(zone), F.col("_mtime").cast("timestamp_ntz")).alias("fetched_at"),
        page.try_cast("bigint").alias("page_no"),
        "body",
    )


class _Page(InputPartition):
    def __init__(self, page_no: int):
        super().__init__(page_no)
        self.page_no = page_no


class _PagesReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.fetcher = options["fetcher"]
        self.first_page = int(options.get("first_page", "1"))
        self.pages = int(options["pages"])
        self.zone = options.get("zone", BUSINESS_ZONE)
        self.fetch_base = int(options.get("fetch_id_base", "0"))

    def partitions(self):
        return [_Page(p) for p in range(self.first_page, self.first_page + self.pages)]

    def read(self, partition: _Page):
        module, _, name = self.fetcher.partition(":")
        fetch = getattr(importlib.import_module(module), name)
        body = fetch(partition.page_no)
        yield (self.fetch_base + partition.page_no, dt.datetime.now(ZoneInfo(self.zone)).replace(tzinfo=None), partition.page_no, body)


class FeedPagesSource(DataSource):
    """Fetch the vendor's paged feed with one Spark partition per page.

    Options: ``fetcher`` (``"module:function"``; the function takes a page number and returns the
    response body as text), ``pages``, optional ``first_page``, ``fetch_id_base`` and ``zone``. The source
    calls the vendor, so a recomputed partition fetches again: land its output once with
    ``land_feed_pages`` and run every later step on the landed copy.
    """

    @classmethod
    def name(cls) -> str:
        return "nightjar_feed_pages"

    def schema(self):
        return FEED_PAGES

    def reader(self, schema):
        return _PagesReader(self.options)


def land_feed_pages(spark: SparkSession, fetcher: str, pages: int, folder: str, first_page: int = 1,
                    fetch_id_base: int = 0) -> DataFrame:
    """Fetch ``pages`` pages once, write them to ``folder`` and return the landed copy."""
    spark.dataSource.register(FeedPagesSource)
    fetched = (spark.read.format(FeedPagesSource.name()).option("fetcher", fetcher).option("pages", str(pages))
               .option("first_page", str(first_page)).option("fetch_id_base", str(fetch_id_base)).load())
    fetched.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)
