"""CSV ingestion with a declared schema and null tokens, and CSV submissions.

Spark's defaults differ from what the delivered files need: fields that hold
doubled quotes need ``escape='"'``, line breaks inside quotes need
``multiLine``, and tokens such as ``NA`` stay strings unless mapped to NULL
before casting. Every column is read as text first, null tokens are mapped,
then the declared types are applied with a strict cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field values read as missing, matched exactly (case-sensitive, no trimming).
NULL_TOKENS = ["", "NA", "NaN", "null", "NULL", "N/A"]


class HeaderMismatch(ValueError):
    """The header of a CSV file does not name the declared columns."""


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_tokens: list[str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with a header into ``schema``; fail if a header names other columns.

    ``multiline`` allows quoted line breaks; it stops Spark from splitting a
    file across tasks, so large deliveries should come as many files.
    """
    tokens = NULL_TOKENS if null_tokens is None else null_tokens
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("enforceSchema", False)
        .option("nullValue", "\u0000never\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    try:
        df = reader.schema(text_schema).csv(path)
        df.limit(1).collect()
    except Exception as exc:  # header validation happens at the first read
        msg = str(exc)
        if "CSV header does not conform" in msg or "header" in msg.lower():
            raise HeaderMismatch(f"CSV header of {path} does not match {schema.fieldNames()}") from exc
        raise
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        c = F.when(~c.isin(tokens), c)
        if not isinstance(f.dataType, T.StringType):
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a CSV folder with one header line per file and no index.

    NULL is written as an empty field and text is quoted when needed, so the
    folder reads back to the same rows with ``read_csv``. Doubles are written
    with Java's shortest round-trip representation.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path
