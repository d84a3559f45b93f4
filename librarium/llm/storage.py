"""How the text operators keep and send the tables they make on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librarium.session import stored

__all__ = ["broadcast_if_small", "stored"]


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else as it is.

    Meant for stored tables of a few narrow columns, whose rows are cheap to
    count; beyond the bound the join shuffles both sides.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
