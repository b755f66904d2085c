"""Join helpers.

A side is broadcast only after its row count has been checked against a limit; beyond the
limit the join is left to the planner, which shuffles both sides (and splits skewed keys when
adaptive execution is on).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast to every executor by the report jobs (the sides are a
# few narrow columns, so this stays well under the executors' broadcast memory).
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check is one distributed count (partial counts per task, summed), so no step
    gathers rows into a single task; ``max_rows = 0`` always takes the shuffled join.
    """
    if max_rows > 0 and df.count() <= max_rows:
        return F.broadcast(df)
    return df
