"""Extraction jobs over stored listing and review pages.

Pages are reduced to the latest fetch of each address first (a refetched
page counts once), and only the columns the parser needs enter the Python
step.  Parsing runs in ``mapInArrow`` one Arrow batch at a time; stamping,
joins, pagination gaps and the skewed review expansion stay in Spark.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from schoolscope.functions import html
from schoolscope.operators.enrich import run_rows
from schoolscope.session import computed_once, ship_package, spread, utc_timestamp
from schoolscope.sources.tables import append_table, read_table

CARD_FIELDS = ["school_name", "address", "gs_rating", "academic_progress", "test_scores",
               "equity_scores", "school_types", "star_rating", "review_link", "school_link"]
CARD_SCHEMA = T.StructType(
    [T.StructField(f, T.ArrayType(T.StringType()) if f == "school_types" else T.StringType())
     for f in CARD_FIELDS] + [T.StructField("city", T.StringType()),
                              T.StructField("error", T.StringType())])
LISTING_COLUMNS = ["page_id", "url", "city", "grade_key", "page_no"]
SUMMARY_FIELDS = {"cards": T.LongType(), "unnamed_cards": T.LongType(), "has_next": T.BooleanType(),
                  "next_url": T.StringType()}
REVIEW_SCHEMA = "url string, review_link string, position int, review_text string"


def _rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """The rows of a batch one at a time, so that only one page is held beside the batch itself."""
    return zip(*((value.as_py() for value in batch.column(c)) for c in columns))


def from_latest_fetch(parsed: DataFrame, pages: DataFrame) -> DataFrame:
    """Keep the rows parsed from each address's latest fetch (ties: larger page id).

    Pages are parsed where they are read and only the parsed rows are kept
    or dropped here, so the page markup never crosses a shuffle: the latest
    fetch is chosen over (address, time, id) alone.
    """
    latest = (pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("l"))
              .select(F.col("l.page_id").alias("page_id")))
    return parsed.join(latest, "page_id", "left_semi").drop("page_id")


_CARD_ROW = pa.schema([pa.field(f, pa.list_(pa.string()) if f == "school_types" else pa.string())
                       for f in CARD_SCHEMA.fieldNames()] + [pa.field("page_id", pa.int64())])


def _cards_batches(batches):
    for batch in batches:
        cols = {name: [] for name in _CARD_ROW.names}
        for pid, url, city, page in _rows(batch, "page_id", "url", "city", "html"):
            for card in html.listing_cards(page, url):
                for f in CARD_FIELDS + ["error"]:
                    cols[f].append(card[f])
                cols["city"].append(city)
                cols["page_id"].append(pid)
        yield pa.RecordBatch.from_pydict(cols, schema=_CARD_ROW)


def extract_school_cards(pages: DataFrame) -> DataFrame:
    """One row per school card of the latest fetch of each listing page."""
    ship_package(pages.sparkSession)
    schema = T.StructType(CARD_SCHEMA.fields + [T.StructField("page_id", T.LongType())])
    parsed = spread(pages.select("page_id", "url", "city", "html")).mapInArrow(_cards_batches, schema)
    return from_latest_fetch(parsed, pages)


def stamp_run(df: DataFrame, batch_id: str, extracted_at: dt.datetime) -> DataFrame:
    """The same run id and UTC time on every row of a run."""
    return df.withColumns({"batch_id": F.lit(batch_id),
                           "extracted_at": utc_timestamp(extracted_at)})


def _run_stamp(batch_id, extracted_at):
    return (batch_id or str(uuid.uuid4()),
            extracted_at or dt.datetime.now(dt.timezone.utc))


def collect_school_listings(pages: DataFrame, batch_id: str | None = None,
                            extracted_at: dt.datetime | None = None) -> DataFrame:
    batch_id, extracted_at = _run_stamp(batch_id, extracted_at)
    cards = stamp_run(extract_school_cards(pages), batch_id, extracted_at)
    return cards.select(*CARD_FIELDS, "city", "batch_id", "extracted_at", "error")


def _summary_batches(batches):
    for batch in batches:
        found = [html.listing_summary(page, url) for url, page in _rows(batch, "url", "html")]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in LISTING_COLUMNS],
             *[pa.array([s[name] for s in found], to_arrow_type(kind)) for name, kind in SUMMARY_FIELDS.items()]],
            [*LISTING_COLUMNS, *SUMMARY_FIELDS])


def listing_summaries(pages: DataFrame) -> DataFrame:
    """One row per stored fetch: what identifies it, its cards and its onward link."""
    ship_package(pages.sparkSession)
    schema = T.StructType([*[pages.schema[c] for c in LISTING_COLUMNS],
                           *[T.StructField(name, kind) for name, kind in SUMMARY_FIELDS.items()]])
    return pages.select(*LISTING_COLUMNS, "html").mapInArrow(_summary_batches, schema)


def listing_extraction_report(pages: DataFrame) -> DataFrame:
    """Cards, unnamed cards and an onward link for every stored fetch."""
    return listing_summaries(pages).drop("next_url")


def _pending(links: DataFrame, pages: DataFrame, carried: list[str]) -> DataFrame:
    """Next addresses nobody fetched; page number and carried columns from the
    linking page with the smallest page number."""
    best = F.min(F.struct((F.col("page_no") + 1).alias("page_no"), *carried)).alias("b")
    pending = (links.where(F.col("next_url").isNotNull()).groupBy(F.col("next_url").alias("url"))
               .agg(best))
    fetched = pages.select("url").distinct()
    return (pending.join(fetched, "url", "left_anti")
            .select("url", *[F.col(f"b.{c}").alias(c) for c in carried],
                    F.col("b.page_no").cast("int").alias("page_no")))


def pending_listing_pages(pages: DataFrame) -> DataFrame:
    return _pending(listing_summaries(pages), pages, ["city", "grade_key"])


def _review_batches(batches):
    for batch in batches:
        out = {"url": [], "review_link": [], "position": [], "review_text": [], "page_id": []}
        for pid, url, link, page in _rows(batch, "page_id", "url", "review_link", "html"):
            for i, text in enumerate(html.review_texts(page)):
                out["url"].append(url)
                out["review_link"].append(link)
                out["position"].append(i)
                out["review_text"].append(text)
                out["page_id"].append(pid)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("url", pa.string()), ("review_link", pa.string()), ("position", pa.int32()),
            ("review_text", pa.string()), ("page_id", pa.int64())]))


def extract_reviews(pages: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """One row per review text of the latest fetch of each review page.

    ``among`` holds the fetches to choose from (``page_id``, ``url`` and
    ``fetched_at``; default: all pages).
    """
    ship_package(pages.sparkSession)
    parsed = (spread(pages.select("page_id", "url", "review_link", "html"))
              .mapInArrow(_review_batches, REVIEW_SCHEMA + ", page_id long"))
    return from_latest_fetch(parsed, pages if among is None else among)


def _next_batches(batches):
    for batch in batches:
        nexts = [html.review_next_url(page, url) for url, page in _rows(batch, "url", "html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("review_link"), batch.column("page_no"), pa.array(nexts, pa.string())],
            ["review_link", "page_no", "next_url"])


def pending_review_pages(pages: DataFrame) -> DataFrame:
    ship_package(pages.sparkSession)
    schema = T.StructType([pages.schema["review_link"], pages.schema["page_no"],
                           T.StructField("next_url", T.StringType())])
    links = pages.select("url", "review_link", "page_no", "html").mapInArrow(_next_batches, schema)
    return _pending(links, pages, ["review_link"])


def valid_review_links(df: DataFrame) -> DataFrame:
    """School rows whose review link is present and starts with 'http'."""
    return df.where(F.col("review_link").startswith("http"))


def collect_school_reviews(raw_schools: DataFrame, review_pages: DataFrame, run: str | None = None,
                           batch_id: str | None = None,
                           extracted_at: dt.datetime | None = None) -> DataFrame:
    """Expand each school row of a run into the reviews of its stored pages.

    Pages are parsed where they are read, and only review texts meet the
    school rows.  Adaptive execution splits the texts of a link that holds
    most of them.
    """
    batch_id, extracted_at = _run_stamp(batch_id, extracted_at)
    schools = valid_review_links(run_rows(raw_schools, run)).select("school_name", "address", "review_link")
    fetches = (review_pages.select("page_id", "url", "fetched_at", "review_link")
               .join(schools.select("review_link").distinct(), "review_link", "left_semi"))
    joined = extract_reviews(review_pages, fetches).join(schools, "review_link")
    return stamp_run(joined.select("school_name", "address", "review_text"), batch_id, extracted_at)


def review_fetch_queue(raw_schools: DataFrame, review_pages: DataFrame) -> DataFrame:
    """Review links of the latest run whose pages are not stored yet."""
    links = (valid_review_links(run_rows(raw_schools, None)).groupBy("review_link")
             .agg(F.count(F.lit(1)).alias("school_rows")))
    stored = review_pages.select("review_link").distinct()
    return links.join(stored, "review_link", "left_anti")


def _text_count_batches(batches):
    for batch in batches:
        counts = [len(html.review_texts(page)) for page, in _rows(batch, "html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("review_link"), batch.column("url"), batch.column("page_id"),
             batch.column("fetched_at"), pa.array(counts, pa.int64())],
            names=["review_link", "url", "page_id", "fetched_at", "texts"])


def review_response_gaps(raw_schools: DataFrame, review_pages: DataFrame) -> DataFrame:
    """Review links of the latest run whose stored pages hold no review text.

    Such links are stored, so the fetch queue skips them, yet they add no
    review rows: the pages are empty, changed layout or were cut off, and
    need refetching.  Each page counts by its latest fetch.  Every fetch is
    parsed where it is read into a small per-fetch text count, so the page
    markup never crosses a shuffle; the latest fetch per address and the sum
    per link are then chosen over those small rows.
    """
    ship_package(review_pages.sparkSession)
    links = (valid_review_links(run_rows(raw_schools, None)).groupBy("review_link")
             .agg(F.count(F.lit(1)).alias("school_rows")))
    schema = "review_link string, url string, page_id long, fetched_at timestamp, texts long"
    fetches = (spread(review_pages.select("review_link", "url", "page_id", "fetched_at", "html"))
               .mapInArrow(_text_count_batches, schema)
               .join(links.select("review_link"), "review_link", "left_semi"))
    latest = (fetches.groupBy("url")
              .agg(F.max(F.struct("fetched_at", "page_id", "texts", "review_link")).alias("l"))
              .select("l.*"))
    per_link = (latest.groupBy("review_link")
                .agg(F.count(F.lit(1)).alias("stored_pages"), F.sum("texts").alias("texts"),
                     F.max("fetched_at").alias("last_fetched_at"))
                .where("texts = 0").drop("texts"))
    return links.join(per_link, "review_link")

# Jobs over a folder of tables --------------------------------------------------

def collect_school_listings_job(spark: SparkSession, tables: str, batch_id: str | None = None,
                                extracted_at: dt.datetime | None = None,
                                table: str = "raw.raw_schools") -> DataFrame:
    """Extract the cards of every stored listing page and append them to the raw table."""
    rows = computed_once(collect_school_listings(read_table(spark, tables, "listing_pages"), batch_id, extracted_at))
    append_table(rows, table, partition_by=["batch_id"])
    return rows


def collect_school_reviews_job(spark: SparkSession, tables: str, run: str | None = None,
                               batch_id: str | None = None, extracted_at: dt.datetime | None = None,
                               table: str = "raw.raw_reviews") -> DataFrame:
    """Expand one run's school rows into reviews and append them to the raw table."""
    rows = computed_once(collect_school_reviews(
        read_table(spark, tables, "raw_schools"), read_table(spark, tables, "review_pages"),
        run, batch_id, extracted_at))
    append_table(rows, table, partition_by=["batch_id"])
    return rows


def listing_extraction_report_job(spark: SparkSession, tables: str) -> DataFrame:
    return listing_extraction_report(read_table(spark, tables, "listing_pages"))


def pending_listing_pages_job(spark: SparkSession, tables: str) -> DataFrame:
    return pending_listing_pages(read_table(spark, tables, "listing_pages"))


def pending_review_pages_job(spark: SparkSession, tables: str) -> DataFrame:
    return pending_review_pages(read_table(spark, tables, "review_pages"))


def review_fetch_queue_job(spark: SparkSession, tables: str) -> DataFrame:
    return review_fetch_queue(read_table(spark, tables, "raw_schools"),
                              read_table(spark, tables, "review_pages"))


def review_response_gaps_job(spark: SparkSession, tables: str) -> DataFrame:
    return review_response_gaps(read_table(spark, tables, "raw_schools"),
                                read_table(spark, tables, "review_pages"))


REVIEW_FETCH_QUEUE_SQL = """
WITH run AS (SELECT batch_id FROM raw_schools ORDER BY extracted_at DESC, batch_id DESC LIMIT 1)
SELECT review_link, count(*)::BIGINT AS school_rows FROM raw_schools
WHERE batch_id = (SELECT batch_id FROM run) AND starts_with(review_link, 'http')
  AND review_link NOT IN (SELECT review_link FROM review_pages)
GROUP BY 1
"""
