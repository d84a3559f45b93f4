"""Recent fiction as readers know it: one book per record or work, its covers, its ISBNs and what changed."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from librarium.functions.payload import EDITION_FIELDS, edition_columns, parse_json_object, parse_string_array, plain_value, with_payload
from librarium.functions.text import cover_url
from librarium.operators import covers as cv
from librarium.operators.editions import combined_isbns
from librarium.operators.revisions import latest_revisions, merge_revisions
from librarium.plans.covers import latest_of
from librarium.plans.curation import curate
from librarium.session import stored
from librarium.sources.dump import parse_delta_lines


def recent_books(current: DataFrame) -> DataFrame:
    """The recent fiction among current records: ``record`` (the dump's key), ``works``, ``texts`` and the curated columns.

    ``texts`` holds the ten edition fields as they are written in the payload.
    """
    parsed = with_payload(current.select(F.col("key").alias("record"), "json_column"))
    fields = edition_columns("payload", EDITION_FIELDS)
    editions = parsed.select("record", plain_value(F.col("payload"), "works").alias("works"), *fields)
    return curate(editions.withColumn("texts", F.array(*EDITION_FIELDS)), keep=("record", "works", "texts"))


def book_covers(books: DataFrame, fetches: DataFrame, decoder: Callable | None = None) -> DataFrame:
    """``record, isbn_pos, image_url`` for every ISBN of ``books`` with a real cover."""
    isbns = stored(books.select("record", F.posexplode(combined_isbns()).alias("isbn_pos", "isbn")).select(
        "record", "isbn_pos", cover_url(F.col("isbn")).alias("image_url")).filter("image_url is not null"))
    asked = stored(isbns.select(F.col("image_url").alias("url")).distinct())
    real = cv.drop_placeholder_covers(cv.decode_bodies(latest_of(asked, fetches).filter("ok"), decoder, pixels=False).filter("width is not null"))
    return isbns.join(real.select(F.col("url").alias("image_url")), "image_url").select("record", "isbn_pos", "image_url")


def search_coverage(current: DataFrame, fetches: DataFrame, decoder: Callable | None = None) -> DataFrame:
    """``year, editions, with_isbn, with_cover``: how many recent fiction records of each year cover search can find."""
    books = stored(recent_books(current))
    named = F.exists(combined_isbns(), lambda isbn: F.coalesce(isbn != "", F.lit(False)))
    covered = book_covers(books, fetches, decoder).select("record", F.lit(1).alias("covered")).distinct()
    return books.select("record", "year", named.alias("named")).join(covered, "record", "left").groupBy("year").agg(
        F.count("*").alias("editions"), F.count_if("named").alias("with_isbn"), F.count("covered").alias("with_cover"))


def work_of(works: Column, record: Column) -> Column:
    """The key of the first object in a ``works`` list; ``record`` where there is none."""
    first = F.filter(parse_string_array(works), lambda x: x.startswith("{"))
    key = parse_json_object(F.try_element_at(first, F.lit(1)), plain_values=False)["key"]
    return F.coalesce(F.nullif(key, F.lit("")), record)


def works(current: DataFrame, fetches: DataFrame, decoder: Callable | None = None) -> DataFrame:
    """One row for each work with recent fiction: ``work, title, editions, first_year, last_year, image_url``.

    The title is that of the newest edition (of several, of the least record), and the
    cover is the first real one, from the newest edition on, in the order of its ISBNs.
    """
    books = stored(recent_books(current).withColumn("work", work_of(F.col("works"), F.col("record"))))
    age = (-F.col("year")).alias("age")
    covers = books.select("record", "work", age).join(book_covers(books, fetches, decoder), "record").groupBy("work").agg(
        F.min(F.struct("age", "record", "isbn_pos", "image_url")).alias("cover"))
    summed = books.groupBy("work").agg(
        F.min(F.struct(age, "record", "title")).alias("newest"), F.count("*").alias("editions"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    return summed.join(covers, "work", "left").select(
        "work", "newest.title", "editions", "first_year", "last_year", "cover.image_url")


def changes(dump: DataFrame, delta_lines: DataFrame) -> DataFrame:
    """``key, change, fields``: recent fiction records that delta lines add, change or remove.

    Only records that the delta names are read further than their key.
    ``fields`` lists the edition fields that differ in a changed record.
    """
    good = stored(parse_delta_lines(delta_lines)[0])
    touched = dump.join(stored(good.select("key").distinct()), "key", "left_semi")
    side = lambda records, name: recent_books(records).select(F.col("record").alias("key"), F.col("texts").alias(name))
    both = side(latest_revisions(touched), "before").join(side(merge_revisions(touched, good), "after"), "key", "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col("before")[i].eqNullSafe(F.col("after")[i]), F.lit(name)) for i, name in enumerate(EDITION_FIELDS)]))
    change = F.when(F.col("before").isNull(), F.lit("added")).when(F.col("after").isNull(), F.lit("removed")).otherwise(F.lit("changed"))
    found = both.select("key", change.alias("change"), F.when(F.col("before").isNotNull() & F.col("after").isNotNull(), differing).alias("fields"))
    return found.filter("fields is null or size(fields) > 0")


def _weighted(text: Column, weights) -> Column:
    """The sum of the first digits of ``text``, each times its weight."""
    return sum((F.ascii(F.substring(text, i + 1, 1)) - 48) * w for i, w in enumerate(weights))


def standard_isbns(current: DataFrame) -> DataFrame:
    """``key, isbn, isbn_13, reason``: each record's different ISBNs in the 13-digit form, or why they have none.

    Hyphens, white space and a leading ``ISBN`` do not count.  Reasons: ``malformed``,
    ``placeholder`` (zeros only) and ``check_digit``.
    """
    lists = with_payload(current.select("key", "json_column")).select(
        "key", plain_value(F.col("payload"), "isbn_13").alias("isbn_13"), plain_value(F.col("payload"), "isbn_10").alias("isbn_10"))
    isbns = lists.select("key", F.explode(F.array_distinct(combined_isbns())).alias("isbn")).filter("isbn != ''").distinct()
    bare = F.regexp_replace(F.regexp_replace("isbn", "[^A-Za-z0-9]", ""), "^(?i:isbn)", "")
    rows = isbns.withColumn("bare", F.upper(bare))
    bare, last = F.col("bare"), F.substring("bare", -1, 1)
    long, short = bare.rlike("^97[89][0-9]{10}$"), bare.rlike("^[0-9]{9}[0-9X]$")
    thirteen = lambda twelve: ((10 - _weighted(twelve, (1, 3) * 6) % 10) % 10).cast("string")
    eleven = _weighted(bare, range(1, 10)) % 11
    right = F.when(long, last == thirteen(bare)).otherwise(last == F.when(eleven == 10, F.lit("X")).otherwise(eleven.cast("string")))
    reason = F.when(~(long | short), F.lit("malformed")).when(bare.rlike("^0+$"), F.lit("placeholder")).when(~right, F.lit("check_digit"))
    twelve = F.concat(F.lit("978"), F.substring(bare, 1, 9))
    return rows.select("key", "isbn", F.when(reason.isNull(), F.when(long, bare).otherwise(F.concat(twelve, thirteen(twelve)))).alias("isbn_13"),
                       reason.alias("reason"))
