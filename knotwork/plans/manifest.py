"""Manifests stored in each output directory so that a later run can resume the build."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from knotwork.files import HadoopFiles

MANIFEST = "_MANIFEST"
PUBLISHED = "_PUBLISHED"


class ResumeError(RuntimeError):
    """Raised when an existing output directory is incomplete or belongs to a different build."""


class BuildOutput:
    """A JSON Lines output directory that tracks whether it is complete and whether it has been published."""

    def __init__(self, files: HadoopFiles, folder: str, settings: dict):
        self._files = files
        self._settings = settings
        self.folder = folder

    def finished_in_run(self) -> int | None:
        """Return the run that wrote the directory, or None if it is missing. Raise `ResumeError` if it is invalid."""
        if not self._files.exists(self.folder):
            return None
        manifest_path = f"{self.folder}/{MANIFEST}"
        if not self._files.exists(manifest_path):
            raise ResumeError(
                f"{self.folder} has no manifest, so it is not complete; move it away to resume"
            )
        manifest = json.loads(self._files.read_text(manifest_path))
        if changed := [
            name
            for name, value in self._settings.items()
            if manifest["settings"].get(name) != value
        ]:
            raise ResumeError(
                f"{self.folder} was built with other settings: {', '.join(changed)}"
            )
        # Directory renames are not atomic on object stores, so the manifest may have moved without all the data.
        if (
            self._files.size(self.folder) - self._files.size(manifest_path)
            != manifest["bytes"]
        ):
            raise ResumeError(
                f"{self.folder} does not hold what its manifest says; move it away to resume"
            )
        return manifest["run"]

    def write(self, records: DataFrame, run_number: int) -> None:
        """Write the records and manifest to a staging directory, then move it into place."""
        with self._files.creating(self.folder) as staging_dir:
            records.select("record").write.text(staging_dir)
            manifest = {
                "run": run_number,
                "bytes": self._files.size(staging_dir),
                "settings": self._settings,
            }
            self._files.write_text(
                f"{staging_dir}/{MANIFEST}", json.dumps(manifest, indent=2)
            )

    def is_published(self) -> bool:
        return self._files.exists(f"{self.folder}/{PUBLISHED}")

    def mark_published(self) -> None:
        self._files.write_text(f"{self.folder}/{PUBLISHED}", "")
