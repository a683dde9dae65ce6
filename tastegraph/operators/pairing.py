"""Joining the rows of a key with each other when some keys have very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that share a cell side: a cell makes at most about this many rows squared.
CELL_ROWS = 1000


def pair_within(left: DataFrame, right: DataFrame, key: str, items: tuple[str, str], size: str) -> DataFrame:
    """Join two tables on a key, spreading keys with many rows over many tasks.

    ``items`` names a column of each side that tells a key's rows apart, and
    ``size`` the column, on both sides, with the key's number of rows.  A key's
    rows fall into size / CELL_ROWS blocks on either side, and every block of
    one side meets every block of the other in a cell of its own.  Keys with up
    to CELL_ROWS rows have one cell.  Returns the columns of both sides,
    without ``size``.
    """

    def in_cells(rows: DataFrame, item: str, own: str, other: str) -> DataFrame:
        blocks = F.ceil(F.col(size) / CELL_ROWS).cast("int")
        placed = rows.withColumns({own: F.pmod(F.xxhash64(item), blocks).cast("int"), "_blocks": blocks})
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).drop("_blocks", size)

    cells = in_cells(left, items[0], "_row", "_column").join(in_cells(right, items[1], "_column", "_row"), [key, "_row", "_column"])
    return cells.drop("_row", "_column")
