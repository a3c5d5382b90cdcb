"""Continuous ingest of landed feed responses.

Responses are read as a stream in arrival order. A streaming de-duplication on ``fetch_id`` drops a
response delivered again (in a later batch or after a restart). Each micro-batch is validated like
the batch load: invalid bodies go to the quarantine folder, products of ok responses to the
products folder, each attempt in a new folder (``streaming.changelog.attempt_folder``). Every
stored product keeps its identity, (``fetch_id``, position in ``goodsList``), so a replayed batch
or a cut-short attempt is removed by de-duplicating on it when the snapshot is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from nightjar.operators import feed
from nightjar.schemas import FEED_FIELDS, FEED_PAGES, PRODUCTS
from nightjar.sources.sinks import new_output_folder
from nightjar.sources.tables import table_path
from nightjar.streaming.changelog import attempt_folder
from nightjar.streaming.counters import read_stream

_IDENTITY = [T.StructField("fetch_id", T.LongType()), T.StructField("position", T.IntegerType())]
STORED_PRODUCTS = T.StructType(_IDENTITY + list(PRODUCTS.fields))


def start_feed_ingest(responses: DataFrame, out_dir: str, processing_time: str | None = None):
    """Start the ingest of a stream of responses (fetch_id, page_no, fetched_at, body)."""
    spark = responses.sparkSession
    products_dir, quarantine_dir = f"{out_dir}/products", f"{out_dir}/quarantine"
    # Empty seeds make both folders readable before the first micro-batch lands.
    spark.createDataFrame([], STORED_PRODUCTS).write.mode("errorifexists").parquet(attempt_folder(products_dir, -1))
    spark.createDataFrame([], FEED_PAGES).write.mode("errorifexists").parquet(attempt_folder(quarantine_dir, -1))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = feed.parse_responses(batch).persist()
        try:
            (parsed.where(F.col("status") == feed.INVALID).select("fetch_id", "fetched_at", "page_no", "body")
             .write.mode("errorifexists").parquet(attempt_folder(quarantine_dir, batch_id)))
            (feed.products_from_responses(parsed, keep_identity=True).write.mode("errorifexists")
             .parquet(attempt_folder(products_dir, batch_id)))
        finally:
            parsed.unpersist()

    unique = responses.dropDuplicates(["fetch_id"])
    writer = unique.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/checkpoint")
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested_products(spark: SparkSession, out_dir: str) -> DataFrame:
    """The products ingested so far (the stream's snapshot), each product once."""
    stored = spark.read.schema(STORED_PRODUCTS).parquet(f"{out_dir}/products")
    return stored.dropDuplicates(["fetch_id", "position"]).select(*FEED_FIELDS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected responses set aside so far, each once."""
    stored = spark.read.schema(FEED_PAGES).parquet(f"{out_dir}/quarantine")
    return stored.dropDuplicates(["fetch_id"]).select("fetch_id", "page_no", "fetched_at", "body")


def run_stream_feed_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           source: str | None = None, max_files_per_trigger: int | None = None,
                           processing_time: str | None = None) -> DataFrame:
    """Ingest the landed responses as a stream and return the products ingested.

    Without ``processing_time`` it processes what has arrived and stops; with it the query keeps
    running (see ``spark.streams``) and the returned DataFrame reads the products ingested so far.
    """
    out = out_dir or new_output_folder(spark, "stream_feed_ingest")
    responses = read_stream(spark, source or table_path(tables_dir, "feed_pages"), max_files_per_trigger)
    query = start_feed_ingest(responses, out, processing_time)
    if processing_time is None:
        query.awaitTermination()
    return read_ingested_products(spark, out)
