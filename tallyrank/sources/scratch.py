"""Intermediate results written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyrank.sources import paths


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared work folder, and read back.

    Steps that need the rows more than once start from these files, and so does
    whatever has to be repeated when an executor is lost.
    """
    path = f"{paths.fresh_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
