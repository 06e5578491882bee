"""A job's output directory: stage tables, score files, models and reports."""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Iterable
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cardscope.runtime import files
from cardscope.runtime.concurrency import map_concurrently
from cardscope.runtime.scratch import new_scratch_path
from cardscope.sources.csv_tables import write_csv
from cardscope.sources.tables import table_path

log = logging.getLogger(__name__)

_SCHEMA_FILE = "_schema.json"


class Workspace:
    """Manages ``tables/``, ``scores/``, ``models/``, ``reports/``, ``journals/`` and ``progress/`` under one root.

    The root defaults to a new directory under ``spark.checkpoint.dir``.

    A step is complete once its marker file in ``progress/`` contains this run's signature and the step's
    settings. The completion marker is written last, so an interrupted step is simply rerun.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, signature: str | None = None
    ):
        self.spark = spark
        self.root = str(root) if root else new_scratch_path(spark, "run")
        self._signature = signature or uuid.uuid4().hex
        log.info("writing to %s", self.root)

    @classmethod
    def resumable(
        cls, spark: SparkSession, root: str | None, data_dir: str, tables: Iterable[str]
    ) -> Self:
        """Create a workspace that reuses steps completed by previous runs on the same input ``tables``."""
        fingerprints = [
            files.fingerprint(spark, table_path(data_dir, table)) for table in tables
        ]
        return cls(spark, root, "\n".join(fingerprints))

    def path(self, *parts: str) -> str:
        return files.join(self.root, *parts)

    def journal_folder(self, name: str, settings: object) -> str:
        """Return a directory for in-progress work, reused only by runs with the same inputs and settings."""
        return self.path(
            "journals",
            f"{name}-{hashlib.sha256(self._stamp(settings).encode()).hexdigest()[:16]}",
        )

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or overwrite table ``name`` and return a DataFrame backed by the written files."""
        path = self.path("tables", name)
        df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
        files.write_text(self.spark, files.join(path, _SCHEMA_FILE), df.schema.json())
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        """Read a table with the schema it was written with, even if the table is empty."""
        path = self.path("tables", name)
        schema = StructType.fromJson(
            json.loads(files.read_text(self.spark, files.join(path, _SCHEMA_FILE)))
        )
        return self.spark.read.schema(schema).parquet(path)

    def is_done(self, step: str, settings: object = ()) -> bool:
        """Return whether the step has completed with the same inputs and settings."""
        marker = self.path("progress", step)
        return files.exists(self.spark, marker) and files.read_text(
            self.spark, marker
        ) == self._stamp(settings)

    def run_once(
        self, step: str, action: Callable[[], object], settings: object = ()
    ) -> None:
        """Run ``action`` unless the step is complete. ``settings`` must cover all dependencies except input tables."""
        if self.is_done(step, settings):
            log.info("keeping finished step %s", step)
            return
        files.write_text(self.spark, self.path("progress", step), "started")
        action()
        files.write_text(self.spark, self.path("progress", step), self._stamp(settings))
        log.info("finished step %s", step)

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        settings: object = (),
        partition_by: str | None = None,
    ) -> DataFrame:
        """Return table ``name``, building and writing it first unless that step is already complete."""
        self.run_once(name, lambda: self.write(name, build(), partition_by), settings)
        return self.read(name)

    def write_scores(self, scores: DataFrame, /, **columns: str) -> None:
        """Write one ``(card_id, target)`` CSV per keyword argument, given as ``output_name=score_column``."""

        def write_score_file(name: str) -> None:
            submission = scores.select("card_id", col(columns[name]).alias("target"))
            write_csv(submission, self.path("scores", name), mode="overwrite")

        map_concurrently(self.spark, write_score_file, columns)

    def report(self, name: str, content: Any) -> None:
        """Log a summary and save it as JSON. ``content`` may be a DataFrame small enough to collect."""
        if isinstance(content, DataFrame):
            content = [row.asDict() for row in sorted(content.collect(), key=str)]
        log.info("%s: %.2000s", name, content)
        files.write_text(
            self.spark,
            self.path("reports", f"{name}.json"),
            json.dumps(content, indent=2),
        )

    def read_report(self, name: str) -> Any:
        return json.loads(
            files.read_text(self.spark, self.path("reports", f"{name}.json"))
        )

    def _stamp(self, settings: object) -> str:
        return f"{self._signature}\n{settings!r}"
