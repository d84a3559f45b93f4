"""Edition-level operators: projection, the curation predicates and row generators.

All of them are column expressions over one row, so Spark fuses a whole chain
into a single whole-stage-codegen pass after the (single) payload parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librarium.functions.payload import EDITION_FIELDS, edition_columns, parse_string_array, with_payload
from librarium.functions.text import extract_year, mentions, mentions_word, parse_pages

# Columns an edition carries into the ISBN expansion, in output order.
ISBN_CARRIED = ("title", "publish_date", "key", "subjects", "description", "genres", "number_of_pages", "languages")


def project_editions(dump: DataFrame, fields=EDITION_FIELDS) -> DataFrame:
    """One row per dump row with the payload's edition fields as text columns.

    ``key`` is the payload's own key, not the dump column.  Nothing is
    filtered: every type and revision gives a row, and an unreadable payload
    gives nulls.
    """
    return with_payload(dump.select("json_column")).select(*edition_columns("payload", fields))


def payload_maps(dump: DataFrame) -> DataFrame:
    """The dump column ``key`` with the whole payload as ``map<string,string>``."""
    return with_payload(dump.select("key", "json_column"), plain_values=True).select("key", "payload")


def filter_language(editions: DataFrame, code: str = "eng") -> DataFrame:
    """Keep rows whose ``languages`` text lists ``/languages/<code>`` (case-sensitive substring)."""
    return editions.filter(F.col("languages").contains(f"/languages/{code}"))


def exclude_subjects(editions: DataFrame, terms=("juvenile", "children")) -> DataFrame:
    """Drop rows whose lower-cased ``subjects`` text contains any term; null subjects are dropped too."""
    cond = None
    for term in terms:
        c = ~mentions(F.col("subjects"), term)
        cond = c if cond is None else cond & c
    return editions.filter(cond)


def require_subject(editions: DataFrame, term: str = "fiction", whole_word: bool = False) -> DataFrame:
    """Keep rows whose lower-cased ``subjects`` text contains ``term`` (as a whole word if asked)."""
    test = mentions_word if whole_word else mentions
    return editions.filter(test(F.col("subjects"), term))


def with_pages(editions: DataFrame) -> DataFrame:
    """Replace ``number_of_pages`` by its lenient integer reading."""
    return editions.withColumn("number_of_pages", parse_pages(F.col("number_of_pages")))


def filter_min_pages(editions: DataFrame, n: int = 100) -> DataFrame:
    """Keep rows with at least ``n`` pages; ``number_of_pages`` becomes the parsed int."""
    return with_pages(editions).filter(F.col("number_of_pages") >= n)


def with_year(editions: DataFrame) -> DataFrame:
    """Append ``year``, read from the free-text ``publish_date``."""
    return editions.withColumn("year", extract_year(F.col("publish_date")))


def filter_min_year(editions: DataFrame, year: int = 2010) -> DataFrame:
    """Keep rows published in ``year`` or later (no upper bound); ``year`` is appended."""
    return with_year(editions).filter(F.col("year") >= year)


def subject_array(editions: DataFrame) -> DataFrame:
    """Replace the ``subjects`` text by its parsed ``array<string>``."""
    return editions.withColumn("subjects", parse_string_array(F.col("subjects")))


def explode_subjects(editions: DataFrame, keep=("key",)) -> DataFrame:
    """One row per subject entry, with ``keep`` columns carried.

    Null, unparsable and empty subject lists give no rows and null entries are
    skipped; repeats within a list stay repeated.
    """
    entries = editions.select(*keep, F.explode(parse_string_array(F.col("subjects"))).alias("subject"))
    return entries.filter(F.col("subject").isNotNull())


def combined_isbns(require_both: bool = False):
    """The ISBN-13 list followed by the ISBN-10 list, as one ``array<string>`` column.

    By default a missing or unreadable list counts as empty.  With
    ``require_both=True`` such a list makes the whole result null, as plain
    array concatenation does.
    """
    i13 = parse_string_array(F.col("isbn_13"))
    i10 = parse_string_array(F.col("isbn_10"))
    if require_both:
        return F.concat(i13, i10)
    empty = F.array().cast("array<string>")
    return F.concat(F.coalesce(i13, empty), F.coalesce(i10, empty))


def combine_isbns(editions: DataFrame, require_both: bool = False) -> DataFrame:
    """``key`` and ``isbns``: each row's ISBN-13 values followed by its ISBN-10 values."""
    return editions.select("key", combined_isbns(require_both).alias("isbns"))


def explode_isbns(editions: DataFrame, require_both: bool = False, carried=ISBN_CARRIED) -> DataFrame:
    """One row per ISBN, ISBN-13 values first, with ``isbn_pos`` (0-based) and ``isbn_single``.

    No trimming, validation or deduplication; an edition with no ISBN gives
    no rows.
    """
    return editions.select(
        *carried, F.posexplode(combined_isbns(require_both)).alias("isbn_pos", "isbn_single")
    )
