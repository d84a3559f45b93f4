"""Profiles of the dump: subject, year, language, type and field distributions.

Every count is a ``groupBy`` whose partial aggregation runs before the
shuffle, so a very frequent value (one subject, one language, one hot record)
costs one partial row per task rather than one shuffled row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from librarium.functions.payload import EDITION_FIELDS, STRICT_JSON, edition_columns, with_payload


def subject_counts(entries: DataFrame) -> DataFrame:
    """``subject, count`` over subject entries (one row per entry), exact string comparison."""
    return entries.groupBy("subject").agg(F.count("*").alias("count"))


def rank_subjects(counts: DataFrame) -> DataFrame:
    """Subjects by count descending, then subject ascending (by code point)."""
    return counts.orderBy(F.col("count").desc(), F.col("subject").asc())


def top_subjects(counts: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` most frequent subjects with ``rank`` 1, 2, ...

    The limit is taken first (a distributed top-k), so numbering the rows
    only ever sees ``limit`` rows.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("subject").asc()).limit(limit)
    order = Window.orderBy(F.col("count").desc(), F.col("subject").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "subject", "count")


def year_counts(editions: DataFrame) -> DataFrame:
    """``year, count`` over editions carrying ``year``; a null year is one group."""
    return editions.groupBy("year").agg(F.count("*").alias("count"))


def language_codes(languages):
    """Distinct language codes listed in a ``languages`` JSON text (``[{"key": "/languages/xxx"}]``).

    Each element is read on its own, so a malformed element (a bare string,
    a nested list) does not hide the others.
    """
    items = F.from_json(F.when(F.ltrim(languages).startswith("["), languages), "array<string>", STRICT_JSON)
    objects = F.filter(items, lambda e: e.startswith("{"))
    keys = F.transform(objects, lambda e: F.from_json(e, "map<string,string>", STRICT_JSON).getItem("key"))
    codes = F.transform(
        F.filter(keys, lambda k: k.startswith("/languages/")), lambda k: F.substring(k, len("/languages/") + 1, 1 << 30)
    )
    return F.array_distinct(codes)


def language_counts(editions: DataFrame) -> DataFrame:
    """``code, editions``: rows listing each language code at least once."""
    codes = editions.select(F.explode(language_codes(F.col("languages"))).alias("code"))
    return codes.groupBy("code").agg(F.count("*").alias("editions"))


def malformed_reason(json_col: str = "json_column", payload_col: str = "payload"):
    """``'null'`` for a missing payload, ``'unparsable'`` for one that is not exactly one JSON object."""
    return F.when(F.col(json_col).isNull(), F.lit("null")).when(F.col(payload_col).isNull(), F.lit("unparsable"))


def malformed_payloads(dump: DataFrame) -> DataFrame:
    """Dump rows whose payload is missing or unreadable, with ``reason``; repeats kept."""
    parsed = with_payload(dump.select("key", "revision", "last_modified", "json_column"))
    return parsed.select("key", "revision", "last_modified", malformed_reason().alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def dump_type_counts(dump: DataFrame) -> DataFrame:
    """Per record type: rows, distinct keys and rows with an unreadable payload."""
    parsed = with_payload(dump.select("type", "key", "json_column"))
    flagged = parsed.select("type", "key", malformed_reason().isNotNull().cast("long").alias("bad"))
    return flagged.groupBy("type").agg(
        F.count("*").alias("rows"), F.count_distinct("key").alias("keys"), F.sum("bad").alias("unreadable")
    )


def payload_field_coverage(dump: DataFrame, fields=EDITION_FIELDS, edition_type: str = "/type/edition") -> DataFrame:
    """How many edition rows give each field a non-null value (one output row per field).

    A single aggregation pass computes every field's count; the ten results are
    then turned into rows with ``stack``.
    """
    editions = with_payload(dump.filter(F.col("type") == edition_type).select("json_column"))
    cols = edition_columns("payload", fields)
    counts = editions.select(*cols).agg(
        F.count("*").alias("__rows"), *[F.count(F.col(f)).alias(f"__p_{i}") for i, f in enumerate(fields)]
    )
    pairs = ", ".join(f"'{f}', __p_{i}" for i, f in enumerate(fields))
    return counts.select(
        F.expr(f"stack({len(fields)}, {pairs}) as (field, present)"), F.col("__rows").alias("rows")
    ).select("field", "rows", "present")
