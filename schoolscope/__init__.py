"""School and review analytics on Spark.

The package turns stored listing and review pages into raw tables, enriches
and scores them, loads staged CSV files in batch or as a stream, builds the
school dimensions, the reviews fact and the school mart, and answers the
dashboard's filter, KPI, map and table questions.  Every job is a function
from DataFrames (or a folder of tables) to a DataFrame, so Catalyst plans the
whole chain and nothing passes through the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
