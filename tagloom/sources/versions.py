"""Crash-safe versioned writes on plain files: each update is a new numbered folder with a commit marker.

Readers see only committed folders, so partial writes are invisible to them. Folders are never
renamed, which keeps this safe on object stores. Each location supports a single writer.
"""

from __future__ import annotations

import json
import math
import re
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from tagloom.operators.membership import apply_bloom_filter
from tagloom.runtime import create_summary_frame
from tagloom.sources import files

_VERSION_PATTERN = re.compile(r"v(\d+)")
_METADATA_FILE = "_note.json"
_COMPLETE = "_COMPLETE"
_FOLDED_FROM, _TIER = "folded_from", "tier"

# Metadata for a full snapshot, which supersedes all earlier versions.
FULL_SNAPSHOT_METADATA = {_FOLDED_FROM: 0}
# Metadata for an initial version that is too large to be worth compacting.
NO_COMPACTION_METADATA = {_TIER: None}


@dataclass(frozen=True)
class Version:
    """A single update to a location. ``note`` holds the metadata recorded by its writer."""

    number: int
    path: str
    note: dict[str, Any]

    @property
    def tier(self) -> int | None:
        """The number of times this version's rows have been compacted, or None if excluded from compaction."""
        return self.note.get(_TIER, 0)


def _list_version_folders(spark: SparkSession, location: str) -> list[tuple[int, str]]:
    matches = filter(
        None, map(_VERSION_PATTERN.fullmatch, files.list_folder(spark, location))
    )
    return sorted((int(match[1]), files.join(location, match[0])) for match in matches)


def iter_committed_versions(spark: SparkSession, location: str) -> Iterator[Version]:
    """Yield the committed versions of ``location``, newest first, skipping superseded ones."""
    superseded_from = math.inf
    for number, path in reversed(_list_version_folders(spark, location)):
        if number < superseded_from and files.exists(
            spark, files.join(path, _COMPLETE)
        ):
            yield (
                version := Version(
                    number,
                    path,
                    json.loads(
                        files.read_text(spark, files.join(path, _METADATA_FILE))
                    ),
                )
            )
            superseded_from = version.note.get(_FOLDED_FROM, number)


def get_latest_version(spark: SparkSession, location: str) -> Version | None:
    """Return the latest committed version of ``location``, or None if there is none."""
    return next(iter_committed_versions(spark, location), None)


def list_superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """List superseded or abandoned version folders for a retention job to delete. New readers never open them."""
    active_numbers = [
        version.number for version in iter_committed_versions(spark, location)
    ]
    older = (
        entry
        for entry in _list_version_folders(spark, location)
        if entry[0] < max(active_numbers, default=0)
    )
    return [path for number, path in older if number not in active_numbers]


@contextmanager
def new_version(spark: SparkSession, location: str, **note: Any) -> Iterator[Version]:
    """Yield the next version to write to, and commit it if the block exits without an error."""
    number = 1 + max(
        (number for number, _ in _list_version_folders(spark, location)), default=0
    )
    version = Version(number, files.join(location, f"v{number:06d}"), note)
    yield version
    files.write_bytes(
        spark,
        files.join(version.path, _METADATA_FILE),
        json.dumps(version.note, indent=2).encode(),
    )
    files.write_bytes(spark, files.join(version.path, _COMPLETE), b"")


class VersionWriter:
    """Writes versions to a location and uses tiered compaction to keep the version count low.

    Once a tier has ``compact_after`` versions, they can be compacted into a single version in the next tier, so each
    row is rewritten only a logarithmic number of times.

    A superseded version is retained for ``retained_writes`` more writes so that in-flight readers can finish, and is
    then deleted. A slower reader fails, but never sees incorrect rows. A writer deletes only the versions it wrote
    itself; ``list_superseded_folders`` lists those left by earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        compact_after: int,
        retained_writes: int,
    ):
        if compact_after < 2:
            raise ValueError(
                f"it takes at least two versions to fold, not {compact_after}"
            )
        self._spark, self._location = spark, location
        self._compact_after = compact_after
        self._retained_writes = retained_writes
        self._live: dict[int, files.ManagedFolder] = {}
        self._folded: deque[list[files.ManagedFolder]] = deque()

    @contextmanager
    def write(self, note: dict[str, Any]) -> Iterator[Version]:
        """Write a version with ``new_version``, then delete superseded versions that are past retention."""
        with new_version(self._spark, self._location, **note) as version:
            folder = files.ManagedFolder(self._spark, version.path)
            yield version
        superseded = [
            number
            for number in self._live
            if number >= note.get(_FOLDED_FROM, math.inf)
        ]
        self._folded.append([self._live.pop(number) for number in superseded])
        self._live[version.number] = folder
        if len(self._folded) > self._retained_writes:
            for expired in self._folded.popleft():
                expired.remove()

    def compact(self, rewrite: Callable[[Sequence[Version], Version], None]) -> None:
        """Compact every full tier. ``rewrite`` merges versions into a new one, which inherits the latest metadata."""
        while versions := self._full_tier():
            newest, oldest = versions[0], versions[-1]
            compaction_metadata = {
                _TIER: newest.tier + 1,
                _FOLDED_FROM: oldest.note.get(_FOLDED_FROM, oldest.number),
            }
            with self.write(newest.note | compaction_metadata) as target:
                rewrite(versions, target)

    def _full_tier(self) -> list[Version]:
        latest = list(
            islice(
                iter_committed_versions(self._spark, self._location),
                self._compact_after,
            )
        )
        return (
            latest
            if len(latest) == self._compact_after and latest[0].tier == latest[-1].tier
            else []
        )


def newest_row(columns: Sequence[str]) -> Column:
    """Return the default merge aggregate, which keeps the most recently upserted row for each key."""
    return max_by(struct(*columns), "version")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table whose upsert cost scales with the changed rows rather than the table size.

    Each upsert writes a version, and reads merge the rows of each key with the ``combine`` aggregate. ``VersionWriter``
    compacts and expires versions, so the folder count stays low no matter how long a stream runs.
    """

    spark: SparkSession
    location: str
    schema: str
    key: Sequence[str]
    combine: Callable[[Sequence[str]], Column] = newest_row
    compact_after: int = 16
    retained_writes: int = 100

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._rows_of(self._versions())

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows for ``keys_df``, plus any Bloom filter false positives. Other rows are not shuffled."""
        return self._rows_of(self._versions(), keys_df)

    def combined(self, rows: DataFrame) -> DataFrame:
        """Aggregate ``rows`` to one row per key using ``combine``."""
        return (
            rows.groupBy(*self.key)
            .agg(self.combine(rows.drop("version").columns).alias("row"))
            .select("row.*")
        )

    def upsert(self, rows: DataFrame, **note: Any) -> None:
        """Insert ``rows`` or merge them with existing rows. Keys must be unique within ``rows``."""
        self._writer.compact(
            lambda versions, target: _write_version(self._rows_of(versions), target)
        )
        with self._writer.write(note) as version:
            _write_version(rows, version)

    def replace(self, rows: DataFrame, **note: Any) -> None:
        """Overwrite the table with ``rows``."""
        with self._writer.write(note | FULL_SNAPSHOT_METADATA) as version:
            _write_version(rows, version)

    def last_note(self) -> dict[str, Any]:
        """Return the metadata of the latest committed version."""
        version = get_latest_version(self.spark, self.location)
        return version.note if version else {}

    @cached_property
    def _writer(self) -> VersionWriter:
        return VersionWriter(
            self.spark, self.location, self.compact_after, self.retained_writes
        )

    def _versions(self) -> list[Version]:
        return list(iter_committed_versions(self.spark, self.location))

    def _rows_of(
        self, versions: Sequence[Version], keys_df: DataFrame | None = None
    ) -> DataFrame:
        if not versions:
            return create_summary_frame(self.spark, [], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, version bigint").option(
            "ignoreMissingFiles", False
        )
        rows = reader.parquet(*[version.path for version in versions])
        rows = rows if keys_df is None else apply_bloom_filter(rows, keys_df, self.key)
        return rows.drop("version") if len(versions) == 1 else self.combined(rows)


def _write_version(rows: DataFrame, version: Version) -> None:
    rows.withColumn("version", lit(version.number).cast("bigint")).write.parquet(
        version.path, "append"
    )
