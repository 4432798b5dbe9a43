"""Track which inputs a job has processed, so that later runs can be incremental."""

import json

from pyspark.sql import SparkSession

from feedmill.sources import folders


class ProgressTracker:
    """Store the fingerprints of each task's processed inputs in numbered checkpoint files under ``path``.

    Checkpoints are written after processing. If one is lost, its inputs are reprocessed, so tasks must be idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._number = max(
            (int(name) for name in folders.children(spark, path) if name.isdigit()),
            default=0,
        )
        checkpoint_json = folders.read_text(spark, self._file()) if self._number else ""
        self._done: dict[str, list[str]] = (
            json.loads(checkpoint_json) if checkpoint_json.endswith("}") else {}
        )

    def pending(
        self, task: str, paths_by_fingerprint: dict[str, str]
    ) -> frozenset[str]:
        """Return the input paths that ``task`` has not processed yet."""
        return frozenset(
            paths_by_fingerprint[fingerprint]
            for fingerprint in paths_by_fingerprint.keys() - self._done.get(task, ())
        )

    def record(self, tasks: list[str], paths_by_fingerprint: dict[str, str]) -> None:
        processed = self._done | dict.fromkeys(tasks, sorted(paths_by_fingerprint))
        if processed != self._done:
            self._number, self._done = self._number + 1, processed
            folders.write_text(self._spark, self._file(), json.dumps(processed))

    def _file(self) -> str:
        return f"{self._path}/{self._number:010d}"
