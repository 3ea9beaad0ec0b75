"""The dashboard's school file: a headed CSV with display column names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.session import work_path
from schoolscope.sources.tables import read_table

# Display names of the dashboard file and the canonical columns they hold.
DISPLAY_TO_CANONICAL = {
    "School Name": "school_name", "City": "city", "Address": "address",
    "School Types": "school_types", "Score Category": "score_category",
    "Academic Progress": "academic_progress", "Test Scores": "test_scores",
    "Star Rating": "star_rating", "Composite Score": "composite_score",
    "lat": "latitude", "lon": "longitude",
    "IsPreK": "is_prek", "IsElementary": "is_elementary", "IsMiddle": "is_middle",
    "IsHigh": "is_high", "Private": "is_private", "Public District": "is_public_district",
    "Public Charter": "is_public_charter",
}


NUMBERS = {"academic_progress", "test_scores", "star_rating", "composite_score", "latitude", "longitude"}
FLAGS = ["is_prek", "is_elementary", "is_middle", "is_high", "is_private", "is_public_district", "is_public_charter"]
COLUMNS = ["school_name", "address", "city", "school_types", "academic_progress", "test_scores", "star_rating",
           "score_category", "composite_score", "latitude", "longitude", *FLAGS]
#: Rows of one file at most; a file with line breaks in its fields is read by one task.
FILE_ROWS = 500_000


def write_dashboard_csv(schools: DataFrame, path: str) -> None:
    """Write staged schools as CSV files under the dashboard's headers."""
    headers = {column: header for header, column in DISPLAY_TO_CANONICAL.items()}
    (schools.withColumn("school_types", F.to_json("school_types"))
     .select(*[F.col(c).alias(headers[c]) for c in COLUMNS])
     .write.options(header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False,
                    ignoreTrailingWhiteSpace=False, maxRecordsPerFile=FILE_ROWS).csv(path))


def read_dashboard_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the file by its headers and give its columns canonical names and types.

    Quoted fields may hold commas, quotes and line breaks.  Empty fields and
    NaN become NULL, the school types text becomes a list, and other texts
    stay as they are, also those that look like numbers.
    """
    df = spark.read.options(header=True, multiLine=True, escape='"').csv(path)
    df = df.withColumnsRenamed({k: v for k, v in DISPLAY_TO_CANONICAL.items() if k in df.columns})

    def typed(name: str):
        text = F.nullif(F.col(name), F.lit(""))
        if name in NUMBERS:
            number = text.try_cast("double")
            return F.when(~F.isnan(number), number)
        if name in FLAGS:
            return text.try_cast("boolean")
        if name == "school_types":
            return F.from_json(text, "array<string>", {"allowSingleQuotes": "true"})
        return text

    return df.select(*[typed(c).alias(c) for c in df.columns])


def load_dashboard_file_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the school stage as the dashboard's file and load its located schools; missing flags count as true."""
    path = work_path(spark, f"dashboard-{uuid.uuid4().hex}")
    write_dashboard_csv(read_table(spark, tables, "staged_schools"), path)
    return (read_dashboard_csv(spark, path).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .withColumns({f: F.coalesce(f, F.lit(True)) for f in FLAGS}).select(*COLUMNS))
