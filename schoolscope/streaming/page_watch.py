"""Watch stored pages as they arrive and find those whose next page was not fetched in time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from schoolscope.functions import html
from schoolscope.session import ship_package
from schoolscope.streaming.sink import write_epoch

#: Hours between a page and its next one at most.
HOURS = 3
#: Kinds of pages and how each finds the address of its next page.
NEXT_PAGE = {"listing": lambda page, url: html.listing_summary(page, url)["next_url"], "review": html.review_next_url}
LINKS_TABLE = "staging.page_links"
PAGE_SCHEMA = "page_id long, url string, fetched_at timestamp, html string"


def page_links(pages: DataFrame, kind: str) -> DataFrame:
    """Every stored fetch with ``next_url``, the page that should follow it (NULL on the last page)."""
    ship_package(pages.sparkSession)
    kept = ["page_id", "url", "fetched_at"]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [NEXT_PAGE[kind](page, url) for url, page in zip(batch["url"].to_pylist(), batch["html"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], pa.array(found, pa.string())], [*kept, "next_url"])

    schema = T.StructType([*[pages.schema[c] for c in kept], T.StructField("next_url", T.StringType())])
    return pages.select(*kept, "html").mapInArrow(read, schema).withColumn("kind", F.lit(kind))


def watch_pages(spark: SparkSession, folder: str, kind: str, checkpoint: str, table: str = LINKS_TABLE,
                processing_time: str | None = None) -> StreamingQuery:
    """Read arriving pages once and store what they link to, without their markup.

    Each kind has a table of its own, named after it.  A restart goes on where
    the stream stopped and stores no page twice.
    """
    def store(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(page_links(batch, kind), f"{table}_{kind}", epoch_id)

    writer = (spark.readStream.schema(PAGE_SCHEMA).parquet(folder).writeStream.foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def overdue_pages(links: DataFrame, hours: int = HOURS) -> DataFrame:
    """Stored pages whose next page exists at no time within ``hours`` before or after them.

    It reads all links stored so far, so a page that arrives late still counts
    and the order of arrival changes nothing.
    """
    pages = links.select(F.col("kind").alias("of"), F.col("url").alias("found"), F.col("fetched_at").alias("at"))
    reach = F.expr(f"INTERVAL {int(hours)} HOURS")
    in_time = ((F.col("kind") == F.col("of")) & (F.col("next_url") == F.col("found"))
               & F.col("at").between(F.col("fetched_at") - reach, F.col("fetched_at") + reach))
    return (links.where("next_url IS NOT NULL").join(pages, in_time, "left_anti")
            .select("kind", "page_id", "url", "next_url", "fetched_at"))
