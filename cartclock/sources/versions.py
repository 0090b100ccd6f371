"""Atomic, versioned publishing of outputs.

Each write goes to a new numbered subfolder and is committed only once its completion marker exists.
A job that fails midway therefore leaves the previous version readable and is safe to rerun. Data is
never overwritten or deleted. Concurrent writers to the same folder are not supported.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from cartclock.sources import files

# Subfolders use Hive-style partition names, so Spark can infer each row's version in a single scan.
VERSION_COLUMN = "version"
# Label for a full version, which supersedes all earlier versions.
FULL = "full"
# Labels for an incremental version and for a compacted version, which supersedes all earlier incremental ones.
CHANGES = "changes"
COMPACTED = "folded"

_COMPLETION_MARKER = "_COMPLETE"
_SUPERSEDED_FOLDER = "_superseded"
_VERSION_DIGITS = 10


class NotPublishedError(FileNotFoundError):
    """Raised when a requested output is missing or only partially written."""


class Version(NamedTuple):
    """A single version subfolder of a published output."""

    number: int
    label: str
    path: str


def _iter_versions_descending(
    spark: SparkSession, folder: str, label: str = "*", complete: bool = False
) -> Iterator[Version]:
    marker = f"/{_COMPLETION_MARKER}" if complete else ""
    for match in files.glob_paths(
        spark, folder, f"{VERSION_COLUMN}={'[0-9]' * _VERSION_DIGITS}-{label}{marker}"
    ):
        path = match.removesuffix(marker)
        name = path.rpartition("=")[2]
        yield Version(int(name[:_VERSION_DIGITS]), name[_VERSION_DIGITS + 1 :], path)


def get_latest_version(spark: SparkSession, folder: str, label: str) -> Version | None:
    """Return the latest committed version with the given label, or None."""
    return next(
        _iter_versions_descending(spark, folder, _validate_label(label), complete=True),
        None,
    )


def get_last_version_number(spark: SparkSession, folder: str) -> int:
    """Return the highest version number, committed or not, or 0 if there are no versions."""
    return next(
        (version.number for version in _iter_versions_descending(spark, folder)), 0
    )


def is_versioned(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains any version, committed or not."""
    return get_last_version_number(spark, folder) > 0


def get_live_versions(spark: SparkSession, folder: str) -> list[Version]:
    """Return the committed versions from the latest full version onward, excluding superseded ones, oldest first."""
    live_versions, seen_compacted = [], False
    for version in _iter_versions_descending(spark, folder, complete=True):
        seen_compacted |= version.label == COMPACTED
        if not (seen_compacted and version.label == CHANGES):
            live_versions.append(version)
        if version.label == FULL:
            break
    return live_versions[::-1]


def require_live_versions(spark: SparkSession, folder: str) -> list[Version]:
    """Return the live versions, or raise ``NotPublishedError`` if there are none."""
    live_versions = get_live_versions(spark, folder)
    if not live_versions:
        state = (
            "was only half written"
            if is_versioned(spark, folder)
            else "has not been written"
        )
        raise NotPublishedError(f"{folder} {state}; run the job that builds it")
    return live_versions


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version."""
    return require_live_versions(spark, folder)[-1].path


def superseded(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of superseded and abandoned versions, which a retention policy may delete."""
    return sorted(
        [
            *(
                version.path
                for version in _iter_versions_descending(
                    spark, f"{folder}/{_SUPERSEDED_FOLDER}"
                )
            ),
            *_list_outdated_paths(spark, folder),
        ]
    )


def archive_superseded_versions(spark: SparkSession, folder: str) -> None:
    """Move superseded and abandoned versions to a subfolder that Spark, Hive and Arrow readers ignore."""
    for path in _list_outdated_paths(spark, folder):
        files.move(
            spark, path, f"{folder}/{_SUPERSEDED_FOLDER}/{path.rpartition('/')[2]}"
        )


def _list_outdated_paths(spark: SparkSession, folder: str) -> list[str]:
    live_numbers = {version.number for version in get_live_versions(spark, folder)}
    latest_number = max(live_numbers, default=0)
    return [
        version.path
        for version in _iter_versions_descending(spark, folder)
        if version.number < latest_number and version.number not in live_numbers
    ]


@contextmanager
def publish(spark: SparkSession, folder: str, label: str = FULL) -> Iterator[str]:
    """Yield the path of a new version, and commit it for readers if the block exits without an exception."""
    path = f"{folder}/{VERSION_COLUMN}={get_last_version_number(spark, folder) + 1:0{_VERSION_DIGITS}d}-{_validate_label(label)}"
    yield path
    files.write_text(spark, f"{path}/{_COMPLETION_MARKER}", "")


def _validate_label(label: str) -> str:
    if not re.fullmatch(r"[\w.-]+", label, re.ASCII):
        raise ValueError(
            f"A version label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )
    return label
