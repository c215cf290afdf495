"""Write a job's output tables, exports and metrics."""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from backshelf.scratch import scratch_path, write_table
from backshelf.sources.filesystem import FileSystem, child

logger = logging.getLogger(__name__)

REPORT_FILE = "report.json"
REPLACED_FOLDER = "_replaced"
# Options for a lossless round trip in each format. By default, CSV trims whitespace and splits rows on
# newlines inside quoted values.
LOSSLESS_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class OutputFolder:
    """A job's output directory, with one subdirectory per result.

    When a later run replaces a result, the previous version is archived under `REPLACED_FOLDER`.
    """

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> OutputFolder:
        """Return a new temporary output directory, cleaned up when the scratch scope or application ends."""
        return cls(spark, scratch_path(spark, "output"))

    def path_of(self, name: str) -> str:
        """Return the path of the named result."""
        return child(self.path, name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so that later steps do not recompute it."""
        return write_table(df, self._vacant_path(name))[0]

    def export(
        self, name: str, df: DataFrame, file_format: str, *partition_by: str
    ) -> DataFrame:
        """Export a table for downstream systems in one of the `LOSSLESS_OPTIONS` formats and read it back."""
        options = LOSSLESS_OPTIONS[file_format]
        path = self._vacant_path(name)
        df.write.options(**options).partitionBy(*partition_by).save(path, file_format)
        # CSV writes null as an empty field and the empty string as "". The reader distinguishes them only if
        # nullValue is set to a string that never occurs in the data.
        reader = self.spark.read.schema(df.schema).options(
            **options, nullValue=uuid.uuid4().hex
        )
        return reader.load(path, file_format).select(*df.columns)

    def report(self, **metrics: Any) -> dict[str, Any]:
        """Log the job's metrics, write them to `REPORT_FILE` and return them."""
        logger.info("%s: %s", self.path, metrics)
        report_json = json.dumps(metrics, indent=2, ensure_ascii=False) + "\n"
        FileSystem(self.spark, self.path).write_text(
            self._vacant_path(REPORT_FILE), report_json
        )
        return metrics

    def _vacant_path(self, name: str) -> str:
        path = self.path_of(name)
        fs = FileSystem(self.spark, self.path)
        if fs.exists(path):
            archive_dir = child(self.path, REPLACED_FOLDER, name)
            fs.make_folder(archive_dir)
            fs.move(
                path,
                child(
                    archive_dir, datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
                ),
            )
        return path


@dataclass(frozen=True)
class JobResult:
    """A job's output tables, read back from storage and keyed by name, and its reported metrics."""

    tables: dict[str, DataFrame]
    figures: dict[str, Any]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]
