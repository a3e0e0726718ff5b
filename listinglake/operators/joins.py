"""Joins against a side that is usually small, with its size checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.session import checkpoint_root

# Largest number of rows a side may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Lost executors then re-read the stored result instead of recomputing
    it, and counting it afterwards costs one cheap scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when it is proven small.

    ``small`` is materialized once and counted. Up to
    ``max_broadcast_rows`` rows it is broadcast, so ``big`` is never
    shuffled and a skewed key on ``big`` costs nothing extra. Beyond that
    the join falls back to a shuffle join, where adaptive execution splits
    skewed partitions.
    """
    small = materialize(small)
    if small.count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
