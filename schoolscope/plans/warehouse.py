"""Lasting warehouse models that other sessions read.

The dimensions and the mart are catalog views defined over the stage tables,
so they follow every later change of the stage; the reviews fact is a table
that changes only when it is rebuilt.  How long they last is up to the
catalog: with a metastore they outlive the application, with Spark's own
in-memory catalog they serve all sessions of one application.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolscope.operators import models
from schoolscope.sources.tables import ensure_namespace, overwrite_table

LOCATION, DETAILS, PERFORMANCE = "dim.location_dim", "dim.school_details_dim", "dim.school_performance_dim"
FACT, MART = "fact.reviews_fact", "analytics.school_performance_reviews_mart"
MODELS = [LOCATION, DETAILS, PERFORMANCE, FACT, MART]

_KEYED = "(SELECT *, md5(concat(school_name, '-', address)) AS school_id FROM {schools})"
VIEW_SQL = {
    LOCATION: f"SELECT DISTINCT {', '.join(models.LOCATION_COLUMNS)} FROM {_KEYED}",
    DETAILS: f"SELECT DISTINCT {', '.join(models.DETAIL_COLUMNS)} FROM {_KEYED}",
    PERFORMANCE: f"SELECT {', '.join(models.PERFORMANCE_COLUMNS)} FROM {_KEYED}",
    MART: f"""
WITH summary AS (
  SELECT school_id, avg(polarity) AS polarity,
         coalesce(listagg(sentiment, ', ') WITHIN GROUP (ORDER BY review_id), '') AS sentiments,
         coalesce(listagg(positive_highlights, ' ') WITHIN GROUP (ORDER BY review_id), '') AS positive_highlights,
         coalesce(listagg(negative_highlights, ' ') WITHIN GROUP (ORDER BY review_id), '') AS negative_highlights
  FROM {{fact}} GROUP BY school_id)
SELECT {', '.join(f'l.{c}' if c in models.LOCATION_COLUMNS else c for c in models.MART_COLUMNS)}
FROM {{location}} l
JOIN (SELECT * EXCEPT (school_name, address) FROM {{details}}) USING (school_id)
JOIN (SELECT * EXCEPT (school_name, address) FROM {{performance}}) USING (school_id)
LEFT JOIN summary USING (school_id)
""",
}


def stored_table(root: str, name: str) -> str:
    """One Parquet table of a folder as a relation that SQL can read."""
    return f"parquet.`{os.path.join(root, f'{name}.parquet')}`"


def publish_warehouse(spark: SparkSession, schools: str, reviews: str, suffix: str = "") -> dict[str, str]:
    """Publish the five models over two stage relations; returns their full names.

    ``schools`` and ``reviews`` are catalog tables or stored files as SQL
    writes them.  Publishing again replaces the models.
    """
    names = {model: model + suffix for model in MODELS}
    for namespace in dict.fromkeys(model.split(".")[0] for model in MODELS):
        ensure_namespace(spark, namespace)
    overwrite_table(models.reviews_fact(spark.sql(f"SELECT * FROM {reviews}")), names[FACT])
    for model, sql in VIEW_SQL.items():
        body = sql.format(schools=schools, fact=names[FACT], location=names[LOCATION], details=names[DETAILS],
                          performance=names[PERFORMANCE])
        spark.sql(f"CREATE OR REPLACE VIEW {names[model]} AS {body}")
    return names


def describe_models(session: SparkSession, names: list[str]) -> DataFrame:
    """Kind, columns and rows of published models, as this session finds them."""
    rows = []
    for name in names:
        found = session.table(name)
        kind = "view" if session.catalog.getTable(name).tableType == "VIEW" else "table"
        rows.append((*name.split("."), kind, len(found.columns), found.agg(F.count(F.lit(1))).first()[0]))
    return session.createDataFrame(rows, "namespace string, name string, kind string, column_count int, row_count long")


def publish_warehouse_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish all models and list them as another session sees them."""
    names = publish_warehouse(spark, stored_table(tables, "staged_schools"), stored_table(tables, "staged_reviews"))
    return describe_models(spark.newSession(), list(names.values()))
