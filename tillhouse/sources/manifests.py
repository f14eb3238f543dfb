"""Versioned JSON manifests that track committed data files on any Hadoop file system."""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field
from typing import Any

from tillhouse.sources.folders import Folder


@dataclass
class Manifest:
    """The committed state of a store.

    ``tables`` lists each table's directories and files, relative to the table root. ``notes``
    holds job checkpoints, so that progress is committed atomically with the data.
    """

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


def latest_manifest(folder: Folder) -> Manifest:
    """Return the manifest with the highest version, or an empty manifest if none exists."""
    version = _latest_manifest_number(folder)
    return (
        Manifest(**json.loads(folder.read(_file_name(version))))
        if version
        else Manifest()
    )


def try_commit_manifest(folder: Folder, manifest: Manifest) -> bool:
    """Commit the manifest with a single rename. Return ``False`` if its version already exists."""
    temp_name = f"draft-{uuid.uuid4().hex}"
    folder.create(temp_name, json.dumps(asdict(manifest), indent=1))
    return folder.rename(temp_name, _file_name(manifest.number))


def _file_name(version: int) -> str:
    return f"{version:012d}.json"


def _latest_manifest_number(folder: Folder) -> int:
    """Find the latest version. Versions have no gaps, so binary search avoids listing the files."""
    low, high = 0, 1
    while folder.has(_file_name(high)):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        if folder.has(_file_name(mid)):
            low = mid
        else:
            high = mid
    return low
