"""Intermediate tables in the shared folder."""

from pyspark.sql import DataFrame

from zonecast.workspace import fresh_path


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written as Parquet to a new folder below the shared one and read back. It cuts the
    lineage as a checkpoint does, at a fraction of the disk for long tables of numbers."""
    path = fresh_path(table.sparkSession, "corpus", name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
