"""An append-only Parquet table with idempotent writes keyed by batch ID."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.filesystem import exists, matching_paths, get_size_bytes
from tallymill.sinks.manifests import ManifestLog, Manifest
from tallymill.sources.literals import lookup_table

Transform = Callable[[DataFrame], DataFrame]

_NUMBER_DIGITS = 8


def _parse_sequence_range(folder: str) -> tuple[int, int]:
    """Return the inclusive sequence range of `<number>-batch-<id>` or `<number>-merged-<first>`."""
    number, kind, suffix = folder.split("-", 2)
    return int(suffix if kind == "merged" else number), int(number)


@dataclass(frozen=True)
class BatchTable:
    """A single-writer table stored as one numbered Parquet subfolder per batch.

    A subfolder is committed once the manifest lists it, so an interrupted write is invisible to
    readers and a retry writes the batch again. Data is never overwritten or deleted.

    `combine` reduces rows to one per key, for example by summing or by keeping the latest, and
    must give the same result however the rows are batched. It runs on each batch and again at read
    time (merge-on-read), so adding a batch does not rewrite the table. When a read would span more
    than `max_folders` subfolders, the newer ones are compacted into one, with or without `combine`.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Transform | None = None
    max_folders: int = 16

    def add(self, df: DataFrame, batch_id: str) -> None:
        """Append a batch unless its ID is already committed, then compact if needed."""
        manifest = self._state()
        if not self._holds(manifest, batch_id):
            combined_df = self.combine(df) if self.combine else df
            folder = self._write(combined_df, f"batch-{batch_id}", manifest)
            manifest = self._log.append(
                manifest, [folder, *manifest.folders], [batch_id]
            )
        if len(manifest.folders) > self.max_folders:
            self._merge(manifest, self._worth_merging(manifest.folders))

    def compact(self) -> None:
        """Compact the whole table into one subfolder, so reads can skip `combine`."""
        if len((manifest := self._state()).folders) > 1:
            self._merge(manifest, len(manifest.folders))

    def holds(self, batch_id: str) -> bool:
        """Return whether the batch with this ID has been committed."""
        return self._holds(self._state(), batch_id)

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later batches.

        `key_filter` filters stored rows by key before `combine`, so only those keys are combined.
        """
        return self._read(self._state().folders, key_filter)

    def superseded_folders(self) -> list[str]:
        """List subfolders that new reads do not need. Delete them only when no writer is active."""
        active = self._state().folders
        return [
            f"{self.path}/{folder}" for folder in self._list("") if folder not in active
        ]

    @property
    def _log(self) -> ManifestLog:
        return ManifestLog(self.spark.sparkContext, f"{self.path}/_log")

    def _holds(self, manifest: Manifest, batch_id: str) -> bool:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_id):
            raise ValueError(
                f"a batch id may hold letters, digits and _.- only: {batch_id!r}"
            )
        return self._log.has_batch(manifest, batch_id)

    def _state(self) -> Manifest:
        """Return the latest manifest, or build one from `_SUCCESS` markers if none exists."""
        if manifest := self._log.latest():
            return manifest
        completed, active = self._list("/_SUCCESS"), []
        for folder in reversed(completed):
            if (
                not active
                or _parse_sequence_range(folder)[1]
                < _parse_sequence_range(active[-1])[0]
            ):
                active.append(folder)
        parts = (folder.split("-", 2) for folder in completed)
        return Manifest(
            0, active, [suffix for _, kind, suffix in parts if kind == "batch"]
        )

    def _list(self, suffix: str) -> list[str]:
        pattern = f"{'[0-9]' * _NUMBER_DIGITS}-*{suffix}"
        paths = matching_paths(self.spark.sparkContext, self.path, pattern)
        return [path.removesuffix(suffix).rpartition("/")[2] for path in paths]

    def _worth_merging(self, folders: Sequence[str]) -> int:
        """Count the newest folders to compact, stopping before one over twice their total size."""
        sizes = [
            get_size_bytes(self.spark.sparkContext, f"{self.path}/{name}")
            for name in folders
        ]
        num_folders = 2
        while num_folders < len(folders) and sizes[num_folders] <= 2 * sum(
            sizes[:num_folders]
        ):
            num_folders += 1
        return num_folders

    def _merge(self, manifest: Manifest, num_folders: int) -> None:
        newer = manifest.folders[:num_folders]
        older = manifest.folders[num_folders:]
        folder = self._write(
            self._read(newer), f"merged-{_parse_sequence_range(newer[-1])[0]}", manifest
        )
        self._log.append(manifest, [folder, *older], [])

    def _read(
        self, folders: Sequence[str], key_filter: Transform | None = None
    ) -> DataFrame:
        if not folders:
            return lookup_table(self.spark, [], self.schema)
        paths = (f"{self.path}/{folder}" for folder in folders)
        stored_df = self.spark.read.schema(self.schema).parquet(*paths)
        df = key_filter(stored_df) if key_filter else stored_df
        if self.combine and len(folders) > 1:
            df = self.combine(df)
        return df.select(*stored_df.columns)

    def _write(self, df: DataFrame, suffix: str, manifest: Manifest) -> str:
        """Write to the next numbered subfolder, skipping paths left by interrupted writes."""
        last_number = (
            _parse_sequence_range(manifest.folders[0])[1] if manifest.folders else 0
        )
        candidates = (
            f"{number:0{_NUMBER_DIGITS}d}-{suffix}" for number in count(last_number + 1)
        )
        sc = self.spark.sparkContext
        folder = next(
            name for name in candidates if not exists(sc, f"{self.path}/{name}")
        )
        writer = df.to(StructType.fromDDL(self.schema)).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self.path}/{folder}")
        return folder
