"""Versioned manifests that list a table's contents. Publishing the next one commits a write."""

import json

from callhouse.storage.folders import Folder


class ConcurrentWriteError(RuntimeError):
    """Another job wrote to the table after this one had opened it."""


def latest_version(folder: Folder) -> tuple[int, dict]:
    """Return the latest version number and its manifest, or `(0, {})` if there is none.

    Versions are contiguous, so an exponential search finds the latest without a directory listing.
    """
    version, step = 0, 1
    while folder.has(_name(version + step)):
        version, step = version + step, 2 * step
    while step := step // 2:
        version += step * folder.has(_name(version + step))
    return version, json.loads(folder.read_text(_name(version))) if version else {}


def publish_version(folder: Folder, version: int, manifest: dict) -> None:
    """Commit the manifest, or raise `ConcurrentWriteError` if the version already exists."""
    if not folder.publish_text(_name(version), json.dumps(manifest)):
        raise ConcurrentWriteError(f"{folder.uri} changed while this job was writing")


def _name(version: int) -> str:
    return f"version-{version:010d}.json"
