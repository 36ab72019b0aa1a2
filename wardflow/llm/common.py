"""Helpers shared by the corpus operators: ASCII lower case, words, and tables saved between steps."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.sources.sinks import new_run_dir


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  Texts of plain ASCII take the fast built-in path."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def saved(df: DataFrame, kind: str) -> DataFrame:
    """Write a table to the shared folder of the session and read it back.

    This cuts the lineage: a lost executor costs a re-read, not the steps before.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"llm/{kind}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
