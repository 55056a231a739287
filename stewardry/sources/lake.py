"""The data lake folder that stores a job's tables, exports and reports."""

import json
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stewardry.sources.files import HadoopFileSystem, join
from stewardry.sources.keyed import KeyedTable
from stewardry.sources.scratch import get_shared_folder, make_unique_path
from stewardry.sources.versioned import Load, VersionedTable

log = logging.getLogger("stewardry")


class Lake:
    """A data lake whose tables are named by their path under the root, such as ``silver/trips_cleaned``.

    The root defaults to a new folder in the cluster's shared checkpoint folder, which is suitable for a trial run.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root) if root else make_unique_path(get_shared_folder(spark), "lake")
        )
        self.files = HadoopFileSystem(spark, self.root)

    def path(self, name: str) -> str:
        return join(self.root, name)

    def table(self, name: str, partition_by: Sequence[str] = ()) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), partition_by)

    def keyed_table(
        self, name: str, keys: Sequence[str], time: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), keys, time)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(name).read()

    def replace(
        self, name: str, rows: DataFrame, load: Load | None = None
    ) -> DataFrame:
        """Atomically replace a table and read back the committed version."""
        table = self.table(name)
        return table.read(table.replace(rows, load).version)

    def rows_written(self, name: str) -> int:
        """Return the number of rows written by a table's latest commit, as recorded in its history."""
        return self.table(name).latest().details["rows_written"]

    def report(self, name: str, **metrics: Any) -> None:
        """Log a job's metrics and write them to ``reports/<name>.json``."""
        metrics_json = json.dumps(metrics, default=str, ensure_ascii=False)
        log.info("%s: %s", name, metrics_json)
        self.files.write_text(self.path(f"reports/{name}.json"), metrics_json)
