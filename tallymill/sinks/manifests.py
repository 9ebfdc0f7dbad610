"""A table's commit log, which tracks its data subfolders and committed batches.

Every commit adds a small versioned manifest, and every batch gets its own marker file. Both are
looked up by path, avoiding directory listings whose cost would grow with the table's history.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import SparkContext

from tallymill.filesystem import exists, read_small_file, write_small_file


class Manifest(NamedTuple):
    """A table snapshot: its subfolders, newest first, and the batches with no marker file yet."""

    version: int
    folders: Sequence[str]
    batches: Sequence[str]


@dataclass(frozen=True)
class ManifestLog:
    """A log of manifests and batch marker files stored in one folder."""

    context: SparkContext
    folder: str

    def latest(self) -> Manifest | None:
        """Return the latest manifest, if any, by exponential search of the contiguous versions."""

        def is_missing(version: int) -> bool:
            return not exists(self.context, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return None
        version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        return Manifest(
            **json.loads(read_small_file(self.context, self._manifest_path(version)))
        )

    def has_batch(self, manifest: Manifest, batch_id: str) -> bool:
        """Return whether a batch was committed in this manifest or an earlier one."""
        return batch_id in manifest.batches or exists(
            self.context, self._mark_path(batch_id)
        )

    def append(
        self, previous: Manifest, folders: Sequence[str], batch_ids: Sequence[str]
    ) -> Manifest:
        """Commit the version after `previous`. Raise if a concurrent writer committed it first."""
        for marker_path in map(self._mark_path, previous.batches):
            if not exists(self.context, marker_path):
                write_small_file(self.context, marker_path, str(previous.version))
        manifest = Manifest(previous.version + 1, folders, batch_ids)
        manifest_json = json.dumps(manifest._asdict())
        write_small_file(
            self.context, self._manifest_path(manifest.version), manifest_json
        )
        return manifest

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/{version:08d}.json"

    def _mark_path(self, batch_id: str) -> str:
        return f"{self.folder}/batch-{batch_id}"
