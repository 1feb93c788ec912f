"""Cutting a hashed order of rows into blocks, so that running sums need no single task."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Rows that one block holds on average; the number of blocks grows with the table.
BLOCK_ROWS = 2000


def block_of(order: Column, rows: int) -> Column:
    """The block of a 64-bit hash, numbered in its order: about ``BLOCK_ROWS`` rows a block."""
    bits = max(1, math.ceil(math.log2(max(rows, 1) / BLOCK_ROWS + 1)))
    return F.shiftright(order, 64 - bits)
