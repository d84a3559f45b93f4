"""Lenient readers for the free-text edition fields, and the cover URL rule.

None of these can make a job fail on bad text: every cast is a ``try_cast``,
so they behave the same whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Where cover images live: the ISBN text is placed between these two parts.
COVER_URL_TEMPLATE = "https://covers.example.net/b/isbn/{isbn}.jpg"

_YEAR = r"[0-9]{4}"
_PAGES = r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$"


def extract_year(publish_date: Column) -> Column:
    """The first run of four ASCII digits in a free-text date, as an int; null when there is none.

    ``'March 3, 2015'`` and ``'c2015'`` give 2015, ``'1999, c2012'`` gives 1999,
    ``'20150301'`` gives 2015 and ``'n.d.'`` gives null.
    """
    return F.regexp_extract(publish_date, _YEAR, 0).try_cast("int")


def parse_pages(number_of_pages: Column) -> Column:
    """A page count read leniently: optional sign, digits and an optional decimal part.

    The integer part is returned (``'120.7'`` gives 120, ``' 250 '`` gives 250);
    anything else, such as ``'xii, 300'`` or ``'1e3'``, and values outside the
    32-bit range give null.
    """
    return F.regexp_extract(number_of_pages, _PAGES, 1).try_cast("int")


def mentions(text: Column, term: str) -> Column:
    """True when the lower-cased text contains ``term`` anywhere; null for null text."""
    return F.lower(text).contains(term.lower())


def mentions_word(text: Column, term: str) -> Column:
    """True when the lower-cased text contains ``term`` with no letter, digit or ``_`` next to it."""
    pattern = r"(?<![A-Za-z0-9_])" + _quote(term.lower()) + r"(?![A-Za-z0-9_])"
    return F.lower(text).rlike(pattern)


def _quote(term: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in term)


def cover_url(isbn: Column, template: str = COVER_URL_TEMPLATE) -> Column:
    """The cover image URL of an ISBN, using its text exactly; null for a null or empty ISBN."""
    head, _, tail = template.partition("{isbn}")
    return F.when(isbn != "", F.concat(F.lit(head), isbn, F.lit(tail)))


def cover_url_sql_body(template: str = COVER_URL_TEMPLATE) -> str:
    """The SQL body of the cover URL rule, for registering it as a session function."""
    head, _, tail = template.partition("{isbn}")
    return f"CASE WHEN isbn <> '' THEN concat({_sql_string(head)}, isbn, {_sql_string(tail)}) END"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
