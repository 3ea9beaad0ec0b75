"""Review analytics over the staged and raw review tables.

Reviews are always aggregated per school before they meet school rows, so a
school holding a tenth of all reviews reaches each join as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.functions import letter_tokens, school_id
from schoolscope.operators.dashboard import located_schools
from schoolscope.operators.ranking import global_rank, rank_within
from schoolscope.schemas import STAGED_REVIEW_COLUMNS, STAGED_SCHOOL_COLUMNS
from schoolscope.session import spread
from schoolscope.sources.tables import read_table


def _first_named() -> list[Column]:
    """Name and address of one row of the group: the smallest pair."""
    first = F.min(F.struct("school_name", "address"))
    return [first[c].alias(c) for c in ("school_name", "address")]


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("school_id", school_id())


def school_review_counts(reviews: DataFrame) -> DataFrame:
    """Per school: rows, distinct texts, counts per sentiment label and mean polarity."""
    s = F.col("sentiment")
    return (_keyed(reviews).where(F.col("school_id").isNotNull()).groupBy("school_id").agg(
        *_first_named(),
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("review").alias("distinct_reviews"),
        F.count_if(s == "Positive").alias("positive"),
        F.count_if(s == "Neutral").alias("neutral"),
        F.count_if(s == "Negative").alias("negative"),
        F.count_if(~F.coalesce(s.isin("Positive", "Neutral", "Negative"), F.lit(False))).alias("unlabeled"),
        F.avg("polarity").alias("mean_polarity")))


def school_sentiment_ranking(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Schools with at least ``min_reviews`` scored reviews, ranked by mean polarity."""
    per_school = (_keyed(reviews).where(F.col("school_id").isNotNull()).groupBy("school_id").agg(
        *_first_named(),
        F.count("polarity").alias("reviews"), F.avg("polarity").alias("mean_polarity"))
        .where(F.col("reviews") >= min_reviews))
    return global_rank(per_school, "mean_polarity", "rank").select(
        "school_id", "school_name", "address", "reviews", "mean_polarity", "rank")


def _review_totals(reviews: DataFrame) -> DataFrame:
    """Per-school review totals, the only form in which reviews meet schools."""
    s = F.col("sentiment")
    return (_keyed(reviews).where(F.col("school_id").isNotNull()).groupBy("school_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("polarity").alias("pol_sum"),
        F.count("polarity").alias("pol_n"), F.count_if(s == "Positive").alias("pos"),
        F.count_if(s == "Negative").alias("neg")))


def sentiment_by_category(schools: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review sentiment per score category of the reviewed schools."""
    categories = (_keyed(schools).where(F.col("school_id").isNotNull())
                  .select("school_id", "score_category").distinct())
    joined = _review_totals(reviews).join(categories, "school_id")
    return joined.groupBy("score_category").agg(
        F.count_distinct("school_id").alias("schools"),
        F.sum("n").alias("reviews"),
        (F.sum("pol_sum") / F.sum("pol_n")).alias("mean_polarity"),
        (F.sum("pos") / F.sum("n")).alias("positive_share"),
        (F.sum("neg") / F.sum("n")).alias("negative_share"))


def rating_sentiment_correlation(schools: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per city, Pearson correlation of school rating with mean review polarity."""
    ratings = (_keyed(schools).where(F.col("school_id").isNotNull() & F.col("gso_rating").isNotNull())
               .select("city", "school_id", "gso_rating").distinct()
               .groupBy("city", "school_id").agg(F.avg("gso_rating").alias("x")))
    polarity = (_review_totals(reviews).where(F.col("pol_n") > 0)
                .select("school_id", (F.col("pol_sum") / F.col("pol_n")).alias("y")))
    points = ratings.join(polarity, "school_id")
    stats = points.groupBy("city").agg(
        F.count(F.lit(1)).alias("schools"), F.covar_samp("x", "y").alias("cov"),
        F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"))
    defined = (F.col("schools") >= 3) & (F.col("vx") > 0) & (F.col("vy") > 0)
    pearson = F.try_divide(F.col("cov"), F.sqrt(F.col("vx") * F.col("vy")))
    return stats.select("city", "schools", F.when(defined, pearson).alias("pearson"))


def school_scorecard(schools: DataFrame, reviews: DataFrame) -> DataFrame:
    """One profile row per staged school: listing figures and review figures.

    Both sides are reduced to one row per school id before the join, so the
    join meets one row per school however many reviews it has.  Schools
    without reviews get 0 reviews and NULL polarity and shares.
    """
    listed = (_keyed(schools).where(F.col("school_id").isNotNull()).groupBy("school_id").agg(
        *_first_named(),
        F.count(F.lit(1)).alias("listing_rows"), F.count_distinct("city").alias("cities"),
        F.max("gso_rating").alias("gso_rating"), F.max("composite_score").alias("composite_score")))
    totals = _review_totals(reviews)
    n = F.col("n")
    return listed.join(totals, "school_id", "left").select(
        "school_id", "school_name", "address", "listing_rows", "cities", "gso_rating",
        "composite_score", F.coalesce(n, F.lit(0)).alias("reviews"),
        F.try_divide(F.col("pol_sum"), F.col("pol_n")).alias("mean_polarity"),
        F.try_divide(F.col("pos").cast("double"), n).alias("positive_share"),
        F.try_divide(F.col("neg").cast("double"), n).alias("negative_share"))


def orphan_reviews(reviews: DataFrame, schools: DataFrame) -> DataFrame:
    """Reviews whose key is NULL or matches no staged school."""
    known = _keyed(schools).where(F.col("school_id").isNotNull()).select("school_id").distinct()
    keyed = _keyed(reviews)
    no_school = keyed.where(F.col("school_id").isNotNull()).join(known, "school_id", "left_anti")
    cols = ["school_id", "reason", *STAGED_REVIEW_COLUMNS]
    return (keyed.where(F.col("school_id").isNull()).withColumn("reason", F.lit("null_id")).select(*cols)
            .unionByName(no_school.withColumn("reason", F.lit("no_school")).select(*cols)))


def schools_without_reviews(schools: DataFrame, reviews: DataFrame) -> DataFrame:
    reviewed = _keyed(reviews).where(F.col("school_id").isNotNull()).select("school_id").distinct()
    return (_keyed(schools).where(F.col("school_id").isNotNull())
            .select("school_id", "school_name", "address", "city").distinct()
            .join(reviewed, "school_id", "left_anti"))


def school_detail(reviews: DataFrame, name: str | None = None, address: str | None = None) -> DataFrame:
    """One school's reviews with its review count and mean polarity on every row.

    Without a name and address the school with the most review rows is shown
    (ties: smallest name, then address), chosen inside the plan.
    """
    if name is None:
        busiest = (reviews.where(F.col("school_name").isNotNull() & F.col("address").isNotNull())
                   .groupBy("school_name", "address").agg(F.count(F.lit(1)).alias("n"))
                   .agg(F.min(F.struct((-F.col("n")).alias("m"), F.col("school_name"),
                                       F.col("address"))).alias("b"))
                   .select(F.col("b.school_name").alias("school_name"),
                           F.col("b.address").alias("address")))
        rows = reviews.join(F.broadcast(busiest), ["school_name", "address"])
    else:
        rows = reviews.where((F.col("school_name") == name) & (F.col("address") == address))
    # One school, so one row of figures: broadcast, and the school's rows are
    # never gathered into one join partition.
    stats = rows.groupBy("school_name", "address").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("polarity").alias("mean_polarity"))
    return rows.join(F.broadcast(stats), ["school_name", "address"]).select(
        "school_name", "address", "review", "polarity", "sentiment", "positive_highlights",
        "negative_highlights", "review_count", "mean_polarity")


def frequent_review_terms(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words per sentiment label, ties at the boundary kept."""
    labelled = spread(reviews.where(F.col("review").isNotNull() & F.col("sentiment").isNotNull())
                      .select("sentiment", "review"))
    counts = (labelled.select("sentiment", F.explode(letter_tokens("review")).alias("token"))
              .groupBy("sentiment", "token").agg(F.count(F.lit(1)).alias("occurrences")))
    ranked = rank_within(counts, ["sentiment"], "occurrences", "rank", descending=True)
    return ranked.where(F.col("rank") <= k).select("sentiment", "token", "occurrences", "rank")


def highlight_terms_by_category(schools: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent words of positive and of negative highlights per score category.

    Word counts are formed per school first, so a school with a tenth of all
    reviews reaches the join with its categories as one row per word; each
    school's words then count once in every category of that school.
    """
    sides = F.array(F.struct(F.lit("positive").alias("side"), F.col("positive_highlights").alias("t")),
                    F.struct(F.lit("negative").alias("side"), F.col("negative_highlights").alias("t")))
    words = (spread(_keyed(reviews).where(F.col("school_id").isNotNull())
                    .select("school_id", F.explode(sides).alias("h")))
             .where(F.col("h.t").isNotNull())
             .select("school_id", F.col("h.side").alias("side"),
                     F.explode(letter_tokens(F.col("h.t"))).alias("token"))
             .groupBy("school_id", "side", "token").agg(F.count(F.lit(1)).alias("n")))
    categories = (_keyed(schools).where(F.col("school_id").isNotNull())
                  .select("school_id", "score_category").distinct())
    counts = (words.join(categories, "school_id").groupBy("score_category", "side", "token")
              .agg(F.sum("n").alias("occurrences")))
    ranked = rank_within(counts, ["score_category", "side"], "occurrences", "rank")
    return ranked.where(F.col("rank") <= k).select("score_category", "side", "token",
                                                   "occurrences", "rank")


def city_rating_distribution(schools: DataFrame) -> DataFrame:
    """Located school rows per city and whole site rating (NULL is its own bucket), with shares."""
    rows = located_schools(schools).where(F.col("city").isNotNull())
    buckets = (rows.groupBy("city", F.floor("gso_rating").cast("int").alias("rating"))
               .agg(F.count(F.lit(1)).alias("schools")))
    totals = buckets.groupBy("city").agg(F.sum("schools").alias("city_schools"))
    return buckets.join(totals, "city").select(
        "city", "rating", "schools", (F.col("schools") / F.col("city_schools")).alias("share"))


def repeated_school_listings(schools: DataFrame) -> DataFrame:
    """Schools listed more than once and the mart rows each one will produce."""
    loc = ["school_name", "address", "city", "coordinates", "latitude", "longitude"]
    det = ["school_name", "address", "school_link", "school_types", "is_prek",
           "is_elementary", "is_middle", "is_high"]
    out = (_keyed(schools).where(F.col("school_id").isNotNull()).groupBy("school_id").agg(
        *_first_named(),
        F.count(F.lit(1)).alias("listing_rows"),
        F.count_distinct(F.struct(*STAGED_SCHOOL_COLUMNS)).alias("distinct_rows"),
        F.count_distinct("city").alias("cities"),
        F.count_distinct(F.struct(*loc)).alias("location_variants"),
        F.count_distinct(F.struct(*det)).alias("detail_variants"))
        .where(F.col("listing_rows") > 1))
    return out.withColumn("mart_rows", F.col("location_variants") * F.col("detail_variants")
                          * F.col("listing_rows"))


# Raw review history -------------------------------------------------------------

def review_volume_daily(raw: DataFrame) -> DataFrame:
    return raw.groupBy(F.to_date("extracted_at").alias("day"), "batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("school_name", "address")).alias("distinct_schools"),
        F.count_distinct("review_text").alias("distinct_texts"))


def first_seen_reviews(raw: DataFrame) -> DataFrame:
    """Each distinct review dated by the first run that found it."""
    return raw.groupBy("school_name", "address", "review_text").agg(
        F.min(F.struct("extracted_at", "batch_id")).batch_id.alias("first_batch_id"),
        F.min("extracted_at").alias("first_seen"), F.max("extracted_at").alias("last_seen"),
        F.count_distinct("batch_id").alias("runs"), F.count(F.lit(1)).alias("rows"))


def shared_review_texts(raw: DataFrame, min_schools: int = 3) -> DataFrame:
    """Texts posted for at least ``min_schools`` different schools."""
    return (raw.groupBy("review_text").agg(
        F.count_distinct(F.struct("school_name", "address")).alias("schools"),
        F.count(F.lit(1)).alias("rows"), F.min("extracted_at").alias("first_seen"))
        .where(F.col("schools") >= min_schools))


def distinct_reviews_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct texts per run (relative error ``rsd``)."""
    return raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("review_text", rsd).cast("long").alias("distinct_texts_estimate"))


# Jobs over a folder of tables --------------------------------------------------

def _staged(spark, tables, name="staged_reviews"):
    return read_table(spark, tables, name)


def school_review_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return school_review_counts(_staged(spark, tables))


def school_sentiment_ranking_job(spark: SparkSession, tables: str, min_reviews: int = 5) -> DataFrame:
    return school_sentiment_ranking(_staged(spark, tables), min_reviews)


def sentiment_by_category_job(spark: SparkSession, tables: str) -> DataFrame:
    return sentiment_by_category(_staged(spark, tables, "staged_schools"), _staged(spark, tables))


def rating_sentiment_correlation_job(spark: SparkSession, tables: str) -> DataFrame:
    return rating_sentiment_correlation(_staged(spark, tables, "staged_schools"), _staged(spark, tables))


def school_scorecard_job(spark: SparkSession, tables: str) -> DataFrame:
    return school_scorecard(_staged(spark, tables, "staged_schools"), _staged(spark, tables))


def orphan_reviews_job(spark: SparkSession, tables: str) -> DataFrame:
    return orphan_reviews(_staged(spark, tables), _staged(spark, tables, "staged_schools"))


def schools_without_reviews_job(spark: SparkSession, tables: str) -> DataFrame:
    return schools_without_reviews(_staged(spark, tables, "staged_schools"), _staged(spark, tables))


def school_detail_job(spark: SparkSession, tables: str, name: str | None = None,
                      address: str | None = None) -> DataFrame:
    return school_detail(_staged(spark, tables), name, address)


def frequent_review_terms_job(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    return frequent_review_terms(_staged(spark, tables), k)


def highlight_terms_by_category_job(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    return highlight_terms_by_category(_staged(spark, tables, "staged_schools"), _staged(spark, tables), k)


def city_rating_distribution_job(spark: SparkSession, tables: str) -> DataFrame:
    return city_rating_distribution(_staged(spark, tables, "staged_schools"))


def repeated_school_listings_job(spark: SparkSession, tables: str) -> DataFrame:
    return repeated_school_listings(_staged(spark, tables, "staged_schools"))


def review_volume_daily_job(spark: SparkSession, tables: str) -> DataFrame:
    return review_volume_daily(read_table(spark, tables, "raw_reviews"))


def first_seen_reviews_job(spark: SparkSession, tables: str) -> DataFrame:
    return first_seen_reviews(read_table(spark, tables, "raw_reviews"))


def shared_review_texts_job(spark: SparkSession, tables: str, min_schools: int = 3) -> DataFrame:
    return shared_review_texts(read_table(spark, tables, "raw_reviews"), min_schools)


def distinct_reviews_approx_job(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_reviews_approx(read_table(spark, tables, "raw_reviews"))


# DuckDB statements that state what the jobs return -----------------------------

_SID = "md5(school_name || '-' || address)"

SCHOOL_REVIEW_COUNTS_SQL = f"""
SELECT {_SID} AS school_id, min(school_name) AS school_name, min(address) AS address,
       count(*)::BIGINT AS reviews, count(DISTINCT review)::BIGINT AS distinct_reviews,
       count(*) FILTER (WHERE sentiment = 'Positive')::BIGINT AS positive,
       count(*) FILTER (WHERE sentiment = 'Neutral')::BIGINT AS neutral,
       count(*) FILTER (WHERE sentiment = 'Negative')::BIGINT AS negative,
       count(*) FILTER (WHERE sentiment IS NULL OR sentiment NOT IN ('Positive','Neutral','Negative'))::BIGINT AS unlabeled,
       avg(polarity) AS mean_polarity
FROM staged_reviews WHERE {_SID} IS NOT NULL GROUP BY 1
"""

SCHOOL_SENTIMENT_RANKING_SQL = f"""
SELECT school_id, school_name, address, reviews, mean_polarity,
       rank() OVER (ORDER BY mean_polarity DESC)::INTEGER AS rank
FROM (SELECT {_SID} AS school_id, min(school_name) AS school_name, min(address) AS address,
             count(polarity)::BIGINT AS reviews, avg(polarity) AS mean_polarity
      FROM staged_reviews WHERE {_SID} IS NOT NULL GROUP BY 1)
WHERE reviews >= 5
"""

SENTIMENT_BY_CATEGORY_SQL = f"""
WITH cats AS (SELECT DISTINCT {_SID} AS school_id, score_category FROM staged_schools
              WHERE {_SID} IS NOT NULL),
r AS (SELECT {_SID} AS school_id, polarity, sentiment FROM staged_reviews WHERE {_SID} IS NOT NULL)
SELECT c.score_category, count(DISTINCT r.school_id)::BIGINT AS schools, count(*)::BIGINT AS reviews,
       avg(polarity) AS mean_polarity,
       (count(*) FILTER (WHERE sentiment = 'Positive'))::DOUBLE / count(*) AS positive_share,
       (count(*) FILTER (WHERE sentiment = 'Negative'))::DOUBLE / count(*) AS negative_share
FROM r JOIN cats c ON r.school_id = c.school_id GROUP BY c.score_category
"""

RATING_SENTIMENT_CORRELATION_SQL = f"""
WITH x AS (SELECT city, school_id, avg(gso_rating) AS x FROM (
             SELECT DISTINCT city, {_SID} AS school_id, gso_rating FROM staged_schools
             WHERE {_SID} IS NOT NULL AND gso_rating IS NOT NULL) GROUP BY city, school_id),
y AS (SELECT {_SID} AS school_id, avg(polarity) AS y FROM staged_reviews
      WHERE {_SID} IS NOT NULL AND polarity IS NOT NULL GROUP BY 1),
p AS (SELECT city, x, y FROM x JOIN y USING (school_id))
SELECT city, count(*)::BIGINT AS schools,
       CASE WHEN count(*) >= 3 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS pearson
FROM p GROUP BY city
"""

SCHOOL_SCORECARD_SQL = f"""
WITH l AS (SELECT {_SID} AS school_id, min(school_name) AS school_name, min(address) AS address,
                  count(*)::BIGINT AS listing_rows, count(DISTINCT city)::BIGINT AS cities,
                  max(gso_rating) AS gso_rating, max(composite_score) AS composite_score
           FROM staged_schools WHERE {_SID} IS NOT NULL GROUP BY 1),
r AS (SELECT {_SID} AS school_id, count(*) AS n, avg(polarity) AS mp,
             count(*) FILTER (WHERE sentiment = 'Positive') AS pos,
             count(*) FILTER (WHERE sentiment = 'Negative') AS neg
      FROM staged_reviews WHERE {_SID} IS NOT NULL GROUP BY 1)
SELECT l.*, coalesce(r.n, 0)::BIGINT AS reviews, r.mp AS mean_polarity,
       r.pos::DOUBLE / r.n AS positive_share, r.neg::DOUBLE / r.n AS negative_share
FROM l LEFT JOIN r USING (school_id)
"""

ORPHAN_REVIEWS_SQL = f"""
WITH k AS (SELECT DISTINCT {_SID} AS school_id FROM staged_schools WHERE {_SID} IS NOT NULL)
SELECT {_SID} AS school_id,
       CASE WHEN {_SID} IS NULL THEN 'null_id' ELSE 'no_school' END AS reason, r.*
FROM staged_reviews r
WHERE {_SID} IS NULL OR {_SID} NOT IN (SELECT school_id FROM k)
"""

SCHOOLS_WITHOUT_REVIEWS_SQL = f"""
SELECT DISTINCT {_SID} AS school_id, school_name, address, city FROM staged_schools
WHERE {_SID} IS NOT NULL
  AND {_SID} NOT IN (SELECT {_SID} FROM staged_reviews WHERE {_SID} IS NOT NULL)
"""

SCHOOL_DETAIL_SQL = """
WITH busiest AS (SELECT school_name, address FROM staged_reviews
                 WHERE school_name IS NOT NULL AND address IS NOT NULL
                 GROUP BY 1, 2 ORDER BY count(*) DESC, school_name, address LIMIT 1)
SELECT r.school_name, r.address, review, polarity, sentiment, positive_highlights,
       negative_highlights, count(*) OVER ()::BIGINT AS review_count,
       avg(polarity) OVER () AS mean_polarity
FROM staged_reviews r JOIN busiest b ON r.school_name = b.school_name AND r.address = b.address
"""

FREQUENT_REVIEW_TERMS_SQL = """
SELECT sentiment, token, occurrences, rnk::INTEGER AS rank FROM (
  SELECT sentiment, token, occurrences,
         rank() OVER (PARTITION BY sentiment ORDER BY occurrences DESC) AS rnk
  FROM (SELECT sentiment, token, count(*)::BIGINT AS occurrences FROM (
          SELECT sentiment, unnest(regexp_extract_all(lower(review), '\\p{L}+')) AS token
          FROM staged_reviews WHERE review IS NOT NULL AND sentiment IS NOT NULL)
        GROUP BY 1, 2))
WHERE rnk <= 20
"""

HIGHLIGHT_TERMS_BY_CATEGORY_SQL = f"""
WITH c AS (SELECT DISTINCT {_SID} AS school_id, score_category FROM staged_schools WHERE {_SID} IS NOT NULL),
h AS (SELECT {_SID} AS school_id, 'positive' AS side, positive_highlights AS t FROM staged_reviews
      WHERE {_SID} IS NOT NULL AND positive_highlights IS NOT NULL
      UNION ALL
      SELECT {_SID}, 'negative', negative_highlights FROM staged_reviews
      WHERE {_SID} IS NOT NULL AND negative_highlights IS NOT NULL),
w AS (SELECT school_id, side, unnest(regexp_extract_all(lower(t), '\\p{{L}}+')) AS token FROM h),
n AS (SELECT c.score_category, w.side, w.token, count(*)::BIGINT AS occurrences
      FROM w JOIN c USING (school_id) GROUP BY 1, 2, 3),
r AS (SELECT *, rank() OVER (PARTITION BY score_category, side ORDER BY occurrences DESC) AS rnk FROM n)
SELECT score_category, side, token, occurrences, rnk::INTEGER AS rank FROM r WHERE rnk <= 10
"""

CITY_RATING_DISTRIBUTION_SQL = """
WITH l AS (SELECT city, gso_rating FROM staged_schools
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND city IS NOT NULL),
b AS (SELECT city, floor(gso_rating)::INTEGER AS rating, count(*)::BIGINT AS schools FROM l GROUP BY 1, 2)
SELECT city, rating, schools, schools::DOUBLE / sum(schools) OVER (PARTITION BY city) AS share FROM b
"""

REPEATED_SCHOOL_LISTINGS_SQL = f"""
SELECT {_SID} AS school_id, min(school_name) AS school_name, min(address) AS address,
       count(*)::BIGINT AS listing_rows,
       count(DISTINCT s)::BIGINT AS distinct_rows,
       count(DISTINCT city)::BIGINT AS cities,
       count(DISTINCT (school_name, address, city, coordinates, latitude, longitude))::BIGINT AS location_variants,
       count(DISTINCT (school_name, address, school_link, school_types, is_prek, is_elementary,
                       is_middle, is_high))::BIGINT AS detail_variants,
       (count(DISTINCT (school_name, address, city, coordinates, latitude, longitude))
        * count(DISTINCT (school_name, address, school_link, school_types, is_prek, is_elementary,
                          is_middle, is_high)) * count(*))::BIGINT AS mart_rows
FROM (SELECT *, staged_schools AS s FROM staged_schools) WHERE {_SID} IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

REVIEW_VOLUME_DAILY_SQL = """
SELECT CAST(extracted_at AS DATE) AS day, batch_id, count(*)::BIGINT AS rows,
       count(DISTINCT (school_name, address))::BIGINT AS distinct_schools,
       count(DISTINCT review_text)::BIGINT AS distinct_texts
FROM raw_reviews GROUP BY 1, 2
"""

FIRST_SEEN_REVIEWS_SQL = """
SELECT school_name, address, review_text, arg_min(batch_id, (extracted_at, batch_id)) AS first_batch_id,
       min(extracted_at) AS first_seen, max(extracted_at) AS last_seen,
       count(DISTINCT batch_id)::BIGINT AS runs, count(*)::BIGINT AS rows
FROM raw_reviews GROUP BY 1, 2, 3
"""

SHARED_REVIEW_TEXTS_SQL = """
SELECT review_text, count(DISTINCT (school_name, address))::BIGINT AS schools,
       count(*)::BIGINT AS rows, min(extracted_at) AS first_seen
FROM raw_reviews GROUP BY 1 HAVING count(DISTINCT (school_name, address)) >= 3
"""
