"""A commit log for atomically replacing output stored in plain Parquet folders.

A writer puts new data in a unique folder, then commits a small numbered record listing the current
folders. Readers use the latest record, so a job that fails midway has no visible effect.
Files are never overwritten or deleted. Only one writer should be active at a time.
"""

from __future__ import annotations

import bisect
import json
import re
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession

from macropanel.sources import files
from macropanel.sources.tables import Location

_DATA_FOLDER_PATTERN = re.compile(r"v([0-9]+)-[0-9a-f]{12}")


class Versions:
    """Tracks the latest version ``number`` and commit ``record`` under ``root`` (0 and empty if there is none)."""

    def __init__(self, spark: SparkSession, root: Location):
        self._spark = spark
        self.root = str(root).rstrip("/")
        # Version numbers are contiguous, so a binary search avoids listing every version a stream has committed.
        upper_bound = 1
        while not self._missing(upper_bound):
            upper_bound *= 2
        self.number = bisect.bisect_left(range(1, upper_bound), True, key=self._missing)
        self.record = (
            json.loads(files.read_text(spark, self._path(self.number)))
            if self.number
            else {}
        )

    def new_folder(self) -> str:
        """Return a unique folder name under ``root`` for one attempt to write the next version."""
        return f"v{self.number + 1:06d}-{uuid.uuid4().hex[:12]}"

    def commit(self, folders: Iterable[str], **changes: Any) -> None:
        """Commit the next version, referencing ``folders`` and applying ``changes`` to the current record.

        Raises ``FileExistsError`` if a concurrent writer has already committed that version.
        """
        record_json = json.dumps(
            {**self.record, **changes, "folders": sorted(set(folders))}, indent=2
        )
        files.create_text_atomically(
            self._spark, self._path(self.number + 1), record_json
        )
        self.number, self.record = self.number + 1, json.loads(record_json)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, which can be deleted once their readers have finished."""
        matches = (
            _DATA_FOLDER_PATTERN.fullmatch(name)
            for name in files.list_names(self._spark, self.root)
        )
        candidates = {
            match[0] for match in matches if match and int(match[1]) <= self.number
        }
        return [
            f"{self.root}/{name}"
            for name in sorted(candidates - set(self.record.get("folders", ())))
        ]

    def _path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:06d}.json"

    def _missing(self, version: int) -> bool:
        return not files.exists(self._spark, self._path(version))
