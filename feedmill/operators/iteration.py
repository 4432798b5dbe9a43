"""Checkpointing and state joins for iterative algorithms."""

from collections import deque

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedmill.operators.keyed import null_safe_join
from feedmill.sources.folders import Scratch

# Broadcast state passes through the driver on every iteration, so it must stay under about 1 MB.
MAX_BROADCAST_ROWS = 10_000


class IterationCheckpointer:
    """Checkpoints each iteration's state to shared storage, so losing an executor costs at most one iteration.

    Only the latest ``kept`` checkpoints are retained on disk.
    """

    def __init__(self, spark: SparkSession, kept: int = 2) -> None:
        self._spark = spark
        self._kept = kept
        self._folders: deque[Scratch] = deque()

    def step(self, state: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Checkpoint ``state`` and return it with its row count and ``metrics``, observed in the same pass."""
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        self._folders.append(Scratch(self._spark))
        checkpoint = self._folders[-1].keep(
            state.observe(observation, F.count("*").alias("rows"), *metric_cols)
        )
        while len(self._folders) > self._kept:
            self._folders.popleft().release()
        return checkpoint, observation.get

    def undo(self) -> None:
        """Discard the latest checkpoint so that iteration can resume from the previous one."""
        self._folders.pop().release()


def join_state(
    df: DataFrame, state: DataFrame, key: str, n_state_rows: int
) -> DataFrame:
    """Join ``df`` to a narrow ``state``: a broadcast join if it is small, otherwise a skew-tolerant shuffle join."""
    if n_state_rows <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(state), key)
    # Without the hint, Spark would still auto-broadcast either side below its own threshold on every iteration.
    return null_safe_join(df, state.hint("shuffle_hash"), [key])
