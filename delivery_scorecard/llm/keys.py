"""Joining a large table with the keys of a few of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys of at most so many rows (some 200 MB) are sent to the other side; more are joined by shuffling both.
BROADCAST_ROWS = 2_000_000


def sized(keys: DataFrame) -> DataFrame:
    """The keys, checkpointed, and marked to be sent whole to the other side of a join if they are few."""
    keys = keys.checkpoint()
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys
