"""Track the ID ranges allocated for a project. The ledger is shared by all of the project's jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from lakegauge.sources import files


class IdLedger:
    """Allocates non-overlapping ID ranges, starting at ``lowest``.

    A range is claimed with a marker file before any of its IDs are used, so an interrupted job can
    leave a gap but never causes duplicates. If two jobs claim a range concurrently, at least one
    sees the other's marker and retries.
    """

    def __init__(self, spark: SparkSession, folder: str, lowest: int = 0) -> None:
        self.lowest = lowest
        self._spark, self._folder = spark, folder
        self._own = files.ManagedFolders(spark)

    def is_new(self) -> bool:
        return not self._claims()

    def reserve(self, count: int) -> int:
        """Reserve ``count`` consecutive IDs and return the first one."""
        while True:
            start_id = max([self.lowest, *self._claims().values()])
            claim_path = f"{self._folder}/{start_id + count}-{uuid.uuid4().hex}"
            self._own.claim(claim_path)
            files.touch(self._spark, claim_path)
            other_claims = {
                path: end for path, end in self._claims().items() if path != claim_path
            }
            if max(other_claims.values(), default=0) <= start_id:
                for stale_path in other_claims:
                    self._own.release(stale_path)
                return start_id

    def _claims(self) -> dict[str, int]:
        """Map each marker file's path to the exclusive end of its ID range."""
        names = files.children(self._spark, self._folder)
        range_ends = {
            f"{self._folder}/{name}": name.partition("-")[0] for name in names
        }
        return {path: int(end) for path, end in range_ends.items() if end.isdigit()}
