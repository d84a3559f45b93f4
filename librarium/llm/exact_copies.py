"""Finding identical texts through a filter in two passes, with SQL functions alone.

The first pass hashes every text to a cell of a filter and notes the cells that
more than one row falls into.  The second pass looks every row up: rows in
other cells have a text of their own and pass straight through, and only the
rest are grouped by their digest.

The cells are counted as rows of two numbers, combined within each task first.
That costs less than merging a whole bitmap from each of many tasks.  One hash
per text is enough: a second would move more cells than it saves rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from librarium.llm.storage import stored

#: Cells for each row; about one row in sixteen then shares its cell by chance.
CELLS_PER_ROW = 16
#: The filter takes 128 MB at most.  Beyond 64 million rows more of them are grouped, with the same result.
MOST_CELLS = 1 << 30


def filter_size(rows: int) -> int:
    """The number of cells for that many rows, a power of two."""
    return min(1 << max(15, (CELLS_PER_ROW * rows - 1).bit_length() if rows else 0), MOST_CELLS)


def shared_cells(cells: DataFrame) -> DataFrame:
    """``bucket, bits``: bitmaps of the cells (column ``cell``) that occur more than once."""
    often = cells.groupBy("cell").count().filter("count > 1")
    return often.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))


def is_set(bits: Column, cell: Column) -> Column:
    """Whether the bitmap ``bits`` of the cell's bucket has the cell; false without a bitmap."""
    at = F.bitmap_bit_position(cell)
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))


def _with_filter(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` with ``several``: whether another row may have the same ``hash``."""
    cell = F.pmod(F.col("hash"), F.lit(size))
    bitmaps = F.broadcast(stored(shared_cells(rows.select(cell.alias("cell")))))
    found = rows.join(bitmaps, F.bitmap_bucket_number(cell) == F.col("bucket"), "left")
    return found.withColumn("several", is_set(F.col("bits"), cell)).drop("bucket", "bits", "hash")


def exact_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every row of ``docs`` (``doc_id, text``).

    Texts are equal when every character is; a null one counts as empty.  Of
    rows with equal texts the one with the largest ``doc_id`` is kept (a null
    one is smallest, and of repeated rows any one); ``keep_id`` is its ``doc_id``.  An empty table gives no rows.

    Texts are read once.  A text that very many rows have is reduced within each
    task, and its one result row is sent to all tasks instead of its rows to one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row")))
    total = rows.count()
    marked = _with_filter(rows.withColumn("hash", F.xxhash64("text_sha256")), filter_size(total))
    several = stored(marked.filter("several").drop("several"))
    groups = stored(several.groupBy("text_sha256").agg(
        F.struct(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("size")).alias("found")))
    large = F.col("found.size") * 1000 > total  # fewer than a thousand groups
    near = several.join(F.broadcast(groups.filter(large)), "text_sha256", "left")
    rest = near.filter("found is null").drop("found").join(groups.filter(~large), "text_sha256")
    alone = F.struct(F.struct("doc_id", "row").alias("keep"), F.lit(1).cast("long").alias("size")).alias("found")
    columns = ["doc_id", "text_sha256", "row", "found"]
    every = marked.filter(~F.col("several")).select("doc_id", "text_sha256", "row", alone).union(
        near.filter("found is not null").select(columns)).union(rest.select(columns))
    return every.select("doc_id", F.col("found.keep.doc_id").alias("keep_id"), F.col("found.size").alias("group_size"),
                        (F.col("row") == F.col("found.keep.row")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, all columns as they were: that with the largest ``doc_id``.

    A null text counts as empty and a null ``doc_id`` is smallest; between equal
    ones any row stays.  Rows that the filter finds alone are never shuffled.
    """
    text = F.coalesce("doc.text", F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).withColumn("hash", F.xxhash64(text))
    marked = _with_filter(rows, filter_size(docs.count()))
    one = marked.filter("several").groupBy(F.sha2(text, 256)).agg(F.max_by("doc", F.struct("doc.doc_id")).alias("doc"))
    return marked.filter(~F.col("several")).select("doc.*").union(one.select("doc.*"))
