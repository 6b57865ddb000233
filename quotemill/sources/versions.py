"""Versioned outputs with atomic commits.

Each write goes to a new subfolder and becomes visible once a small numbered manifest references it::

    <path>/commit=00000001-3f9c1a7e/...
    <path>/_versions/00000001.json

A job that fails mid-write therefore leaves the previous version readable, and reruns do not affect
concurrent readers. Nothing is deleted: subfolders that the latest manifest does not reference are left
to the deployment's retention policy. Each output supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from quotemill.sources.filesystem import Location


@dataclass(frozen=True)
class Version:
    """A manifest listing the output's subfolders. Version 0 means nothing has been committed."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    n_buckets: int | None = None


class VersionedFolder:
    """Allocates a subfolder of ``path`` for each write and commits it on completion."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)
        self._seen = Version()

    def current(self) -> Version:
        """Return the latest committed version.

        Version numbers are contiguous, so an exponential search from the cached version avoids
        listing the many manifests that a long-running stream accumulates.
        """
        number, step = self._seen.number, 1
        while step:
            if self._manifest(number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > self._seen.number:
            self._seen = Version(**json.loads(self._manifest(number).read_text()))
        return self._seen

    def paths(self, version: Version | None = None) -> list[str]:
        """Return the subfolder paths of ``version`` (default: current), oldest first."""
        return [
            f"{self._root.path}/{folder}"
            for folder in (version or self.current()).folders
        ]

    @contextmanager
    def commit(
        self, *, keep_earlier: bool, schema: dict | None = None
    ) -> Iterator[str]:
        """Yield a new subfolder path and commit it if the block succeeds.

        If ``keep_earlier`` is true, append it to the current subfolders; otherwise replace them.
        """
        previous = self.current()
        folder = _new_commit_folder_name(previous)
        yield f"{self._root.path}/{folder}"
        self._publish(
            Version(
                previous.number + 1,
                [*previous.folders, folder] if keep_earlier else [folder],
                schema,
            )
        )

    @contextmanager
    def commit_partitions(
        self, superseded: Sequence[str], schema: dict, n_buckets: int | None
    ) -> Iterator[str]:
        """Like :meth:`commit`, but for a partitioned write that replaces the ``superseded`` partition folders."""
        previous = self.current()
        folder = _new_commit_folder_name(previous)
        yield f"{self._root.path}/{folder}"
        new_folders = [
            f"{folder}/{name}"
            for name in (self._root / folder).children()
            if "=" in name
        ]
        retained_folders = sorted(set(previous.folders) - set(superseded))
        self._publish(
            Version(
                previous.number + 1,
                [*retained_folders, *new_folders],
                schema,
                n_buckets,
            )
        )

    def _publish(self, version: Version) -> None:
        temp_manifest = self._root / f"_versions/{uuid.uuid4().hex}.draft"
        temp_manifest.write_text(json.dumps(asdict(version)))
        temp_manifest.publish_as(self._manifest(version.number))

    def _manifest(self, number: int) -> Location:
        return self._root / f"_versions/{number:08d}.json"


def _new_commit_folder_name(previous: Version) -> str:
    return f"commit={previous.number + 1:08d}-{uuid.uuid4().hex[:8]}"
