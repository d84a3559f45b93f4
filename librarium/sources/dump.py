"""Catalogue dumps and delta files.

A dump line has five tab-separated fields: ``type``, ``key``, ``revision``,
``last_modified`` and the JSON payload.  Full dumps are read with Spark's CSV
reader; delta files arrive as raw lines (``file_name``, ``line_no``, ``line``)
and are split and typed here with column expressions, so malformed lines can
be quarantined with a reason instead of silently becoming nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from librarium.functions.payload import parse_json_object
from librarium.operators.joins import join_small

DUMP_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("last_modified", T.TimestampNTZType()),
        T.StructField("json_column", T.StringType()),
    ]
)

_INT = r"^[+-]?[0-9]+$"
_ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
_ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def read_dump(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Scan a tab-separated dump with the fixed five-column schema.

    Quoting is switched off because payloads contain quotes.  ``header=True``
    discards the first line of every file, which loses a record when the dump
    has no header line.
    """
    return (
        spark.read.option("sep", "\t")
        .option("quote", "")
        .option("escape", "")
        .option("header", str(header).lower())
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .schema(DUMP_SCHEMA)
        .csv(path)
    )


def load_dump_file(spark: SparkSession, text_path: str, table_path: str) -> DataFrame:
    """Load a dump's text into a new table at ``table_path``, one record per line, and return the table.

    Only a line feed ends a line, and tabs alone separate fields: quotation marks, backslashes,
    carriage returns and white space stay as they are.  There is no header, and no
    line is lost: empty and missing fields are null, as are a revision that is no
    integer and a ``last_modified`` that starts with no date, and whatever follows the fourth
    tab belongs to the payload.
    """
    fields = F.split("value", "\t", 5)
    text = lambda i: F.nullif(F.try_element_at(fields, F.lit(i)), F.lit(""))
    records = spark.read.option("lineSep", "\n").text(text_path).select(
        text(1).alias("type"), text(2).alias("key"), F.when(text(3).rlike(_INT), text(3).try_cast("int")).alias("revision"),
        F.when(text(4).rlike(_ISO_DATE_PREFIX), F.substring(text(4), 1, 10).try_cast("date")).alias("last_modified"),
        text(5).alias("json_column"))
    records.write.parquet(table_path)
    return spark.read.parquet(table_path)


def _field(i: int) -> Column:
    """The ``i``-th tab-separated field (1-based) of the split line, null when the line is shorter."""
    return F.try_element_at(F.col("__f"), F.lit(i))


def _drop_cr(col: str) -> Column:
    c = F.col(col)
    return F.when(c.endswith("\r"), F.expr(f"substring({col}, 1, length({col}) - 1)")).otherwise(c)


def split_delta_lines(lines: DataFrame) -> DataFrame:
    """Split raw delta lines and give each a rejection ``reason`` (null for a good line); the raw ``line`` is kept.

    A good line splits into exactly five fields with a non-empty type and key,
    an integer revision, an ISO-8601 local date-time and one JSON object.  One
    leading byte-order mark and one trailing carriage return are dropped first.
    """
    no_bom = F.when(F.substring("line", 1, 1) == "\ufeff", F.expr("substring(line, 2)")).otherwise(F.col("line"))
    df = lines.select("file_name", "line_no", "line", no_bom.alias("__l"))
    df = df.select("file_name", "line_no", "line", _drop_cr("__l").alias("__l"))
    df = df.select("file_name", "line_no", "line", F.split("__l", "\t", -1).alias("__f"))
    f = _field
    rev_text, ts_text = f(3), f(4)
    revision = F.when(rev_text.rlike(_INT), rev_text.try_cast("int"))
    last_modified = F.when(ts_text.rlike(_ISO_LOCAL), ts_text.try_cast("timestamp_ntz"))
    df = df.select(
        "file_name",
        "line_no",
        "line",
        F.size("__f").alias("__n"),
        f(1).alias("type"),
        f(2).alias("key"),
        revision.alias("revision"),
        last_modified.alias("last_modified"),
        f(5).alias("json_column"),
    )
    payload_ok = parse_json_object(F.col("json_column"), plain_values=False).isNotNull()
    reason = (
        F.when(F.col("__n") != 5, F.lit("field_count"))
        .when((F.col("type") == "") | (F.col("key") == ""), F.lit("empty_type_or_key"))
        .when(F.col("revision").isNull(), F.lit("bad_revision"))
        .when(F.col("last_modified").isNull(), F.lit("bad_timestamp"))
        .when(~payload_ok, F.lit("bad_payload"))
    )
    return df.withColumn("reason", reason).drop("__n")


def parse_delta_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed good lines and quarantined lines of delta files.

    Returns ``(good, rejected)``.  ``good`` has ``file_name, line_no, type, key,
    revision, last_modified, json_column``; ``rejected`` has ``file_name,
    line_no, line, reason``.  Repeated lines are kept; nothing is deduplicated.
    """
    split = split_delta_lines(lines)
    good = split.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", "type", "key", "revision", "last_modified", "json_column"
    )
    rejected = split.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return good, rejected


def read_delta_lines_with_header(lines: DataFrame) -> DataFrame:
    """Read delta lines the way a headed CSV scan reads a dump: lenient, bad fields null.

    The first line of each file is discarded whatever it holds and blank lines
    are skipped.  Fields are split on tabs after dropping a trailing carriage
    return; missing fields are null and fields after the fifth are ignored.
    ``revision`` is null unless its field is an integer and ``last_modified`` is
    the calendar date its field starts with, if any.

    The first line number of each file comes from a grouped minimum, which
    Spark pre-aggregates before the shuffle; that one-row-per-file table is
    broadcast back to the lines (after a size check), so a file holding most
    of the lines never lands on one reducer.
    """
    firsts = lines.groupBy("file_name").agg(F.min("line_no").alias("__first"))
    body = join_small(lines, firsts, "file_name").filter(F.col("line_no") != F.col("__first"))
    body = body.select(_drop_cr("line").alias("__l"))
    body = body.filter(F.trim("__l") != "")
    body = body.select(F.split("__l", "\t", -1).alias("__f"))
    f = _field
    rev_text, ts_text = f(3), f(4)
    return body.select(
        f(1).alias("type"),
        f(2).alias("key"),
        F.when(rev_text.rlike(_INT), rev_text.try_cast("int")).alias("revision"),
        F.when(ts_text.rlike(_ISO_DATE_PREFIX), F.substring(ts_text, 1, 10).try_cast("date")).alias("last_modified"),
        f(5).alias("json_column"),
    )


def save_dump_table(dump: DataFrame, name: str, buckets: int = 512, mode: str = "errorifexists") -> None:
    """Store a dump as a catalog table bucketed and sorted by ``key``.

    Jobs that pick each record's current revision group by ``key``; over a
    table bucketed this way Spark plans those aggregations without a shuffle,
    so repeated runs over a large dump do not move the payloads again.
    """
    dump.write.mode(mode).bucketBy(buckets, "key").sortBy("key").saveAsTable(name)
