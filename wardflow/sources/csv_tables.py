"""Source tables delivered as CSV, read with their declared types.

Every field is read as text and converted by the table's schema, because Spark's own
schema for CSV goes by position and turns unfit values into NULL.  Columns are found by
their header names.  An empty field is NULL and a quoted empty field is empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands for an unquoted empty field while reading; U+FFFF never occurs in text.
ABSENT = "￿"


def typed(name: str, kind: T.DataType) -> Column:
    """A text field as ``kind``; a value that does not fit fails the query.

    Whole numbers may end in ``.0``, as columns with gaps are often exported.
    """
    text = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.BooleanType):
        value = F.when(F.lower(text) == "true", F.lit(True)).when(F.lower(text) == "false", F.lit(False))
    elif isinstance(kind, (T.IntegerType, T.LongType)):
        value = F.when(text.rlike(r"^[+-]?\d+(\.0+)?$"), F.substring_index(text, ".", 1).try_cast(kind))
    else:
        value = text.try_cast(kind)
    unfit = F.raise_error(F.concat(F.lit(f"column {name} holds a value that is no {kind.simpleString()}: "), text))
    return F.when(text.isNull(), F.lit(None)).when(value.isNotNull(), value).otherwise(unfit).cast(kind)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, with_position: bool = False) -> DataFrame:
    """Read a CSV file, or a folder of files with equal headers, as ``schema``.

    Columns may come in any order and extra ones are dropped; a missing one raises
    ValueError.  Text keeps its white space, quotes, backslashes and line breaks.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
           .option("nullValue", ABSENT).option("emptyValue", "").option("enforceSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("maxCharsPerColumn", -1).csv(path))
    if missing := [name for name in schema.names if name not in raw.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    # A file is read by one task in order, so the running number orders its rows.
    position = [F.col("_metadata.file_name").alias("_source_file"),
                F.monotonically_increasing_id().alias("_source_row")] if with_position else []
    return raw.select(*[typed(field.name, field.dataType).alias(field.name) for field in schema], *position)
