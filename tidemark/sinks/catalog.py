"""Named result tables in the session's catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Marks the catalog tables that jobs create over their own folders.
OWN = "TBLPROPERTIES ('tidemark.result' = 'true')"


def release_name(spark: SparkSession, table: str) -> None:
    """Free the name of a table that an earlier run of a job created; its files stay.

    Any other table of that name is left alone, and the job stops.
    """
    if not spark.catalog.tableExists(table):
        return
    if not any(r["key"] == "tidemark.result" for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()):
        raise ValueError(f"{table} exists and is not a result table of this library; choose another name")
    spark.sql(f"DROP TABLE {table}")
