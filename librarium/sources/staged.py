"""CSV interchange: reports, staged curated shards and embedding exports.

CSV is written and read with the same explicit options so text survives the
round trip: fields are quoted when needed, quotes are doubled, nothing is
trimmed, and reading is multi-line so descriptions with newlines stay in one
row.  Reads always take an explicit schema; inference would turn ISBN text
such as ``0306406152`` into a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from librarium.functions.vectors import parse_vector_string, vector_to_string

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
}
_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


# Tables that a later stage reads mark nulls, so that empty and missing text (or vectors) differ.
_STAGE_WRITE_OPTIONS = {**_WRITE_OPTIONS, "nullValue": "\\N"}
_STAGE_READ_OPTIONS = {**_READ_OPTIONS, "nullValue": "\\N"}


def _marked(df: DataFrame) -> DataFrame:
    """Text that begins with a backslash gets another one, so that none reads like the mark for null."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), F.col(c))).otherwise(F.col(c)) for c in text})


def _unmarked(df: DataFrame) -> DataFrame:
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c).startswith("\\\\"), F.substr(F.col(c), F.lit(2))).otherwise(F.col(c)) for c in text})


def write_report(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a report as headed CSV; by default fail instead of overwriting an existing report."""
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def write_sharded(df: DataFrame, path: str, shards: int = 500, fmt: str = "csv", mode: str = "errorifexists") -> None:
    """Spread rows evenly over ``shards`` files so the next stage gets parallel input.

    A round-robin repartition balances the files whatever the key distribution.
    CSV files write nulls as ``\\N``; :func:`read_staged_csv` reads them back as null.
    """
    rows = df.repartition(shards)
    if fmt == "csv":
        _marked(rows).write.mode(mode).options(**_STAGE_WRITE_OPTIONS).csv(path)
    else:
        rows.write.mode(mode).format(fmt).save(path)


def read_staged_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV shards back with an explicit schema, multi-line text intact."""
    return _unmarked(spark.read.options(**_STAGE_READ_OPTIONS).schema(schema).csv(path))


def write_embedding_csv(
    df: DataFrame, path: str, vector_col: str = "image_embedding", mode: str = "errorifexists"
) -> None:
    """Write rows as headed CSV with the vector replaced by comma-joined ``image_embedding_str``.

    Nulls are written as ``\\N``, so empty text and empty vectors read back as
    empty rather than null.
    """
    cols = [c for c in df.columns if c != vector_col]
    text = F.when(F.col(vector_col).isNotNull(), vector_to_string(F.col(vector_col)))
    out = df.select(*cols, text.alias(f"{vector_col}_str"))
    _marked(out).write.mode(mode).options(**_STAGE_WRITE_OPTIONS).csv(path)


def read_embedding_csv(
    spark: SparkSession, path: str, schema: T.StructType, vector_col: str = "image_embedding"
) -> DataFrame:
    """Read an embedding CSV written by :func:`write_embedding_csv` and parse the vector back.

    ``schema`` describes the file's columns, with ``<vector_col>_str`` as a string.
    """
    df = _unmarked(spark.read.options(**_STAGE_READ_OPTIONS).schema(schema).csv(path))
    return df.withColumn(vector_col, parse_vector_string(F.col(f"{vector_col}_str")))


def write_embeddings(df: DataFrame, path: str, fmt: str = "csv", vector_col: str = "image_embedding",
                     mode: str = "errorifexists") -> None:
    """Write an embedding table: CSV with the vector as comma-joined text, or any other format as is."""
    if fmt == "csv":
        write_embedding_csv(df, path, vector_col, mode)
    else:
        df.write.mode(mode).format(fmt).save(path)


def read_embeddings(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None,
                    vector_col: str = "image_embedding") -> DataFrame:
    """Load a search corpus: Parquet (or another typed format) as is, or an embedding CSV parsed back."""
    if fmt == "csv":
        if schema is None:
            raise ValueError("reading an embedding CSV needs its schema")
        return read_embedding_csv(spark, path, schema, vector_col)
    return spark.read.format(fmt).load(path)
