"""Finding out which rows of a batch a large stored table already holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids that are sent to every task at most; a million of them take about 100 MB.
MOST_SENT_IDS = 1_000_000


def not_stored(
    rows: DataFrame, stored: DataFrame, key: str | Sequence[str] = "transaction_id", most_sent: int = MOST_SENT_IDS
) -> DataFrame:
    """The rows whose key, of one or more columns, does not occur in ``stored``; rows without a key are kept.

    The ids of a small batch are sent to where the stored table is read, and the ones found there come
    back, so the stored table is scanned for its keys and never shuffled.  Larger batches are
    joined by a shuffle.  ``rows`` is counted first, so it should be cached or saved.
    """
    key = [key] if isinstance(key, str) else list(key)
    stored = stored.select(*key)
    if rows.count() > most_sent:
        return rows.join(stored, key, "left_anti")
    known = stored.join(F.broadcast(rows.select(*key)), key, "left_semi").distinct()
    return rows.join(F.broadcast(known), key, "left_anti")
