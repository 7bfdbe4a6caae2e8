"""Publish result tables atomically, so that readers never see a partial write.

Every write goes to a new Parquet directory, ``<output>/<table>/<number>``, and is committed once the table's
``manifest.json`` lists that directory. A rerun replaces a table by superseding its earlier directories, an interrupted
run leaves the previous version intact, and no data is ever deleted. A table supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, left, lit, md5, regexp_replace, when

from covey.operators.skew import get_latest_rows
from covey.runtime import new_scratch_path, resolve_hadoop_path

# The backup manifest is written first, so one of the two is intact no matter when a writer fails.
MANIFEST = "manifest.json"
_SPARE_MANIFEST = "manifest.spare.json"

# Compaction threshold, in directories. Upserts rewrite the whole table; appends merge this many of the same tier.
_MAX_FOLDERS = 16

# Maximum length of a value that can be used unchanged in a partition directory name.
_MAX_PARTITION_VALUE_LENGTH = 64
_UNSAFE_CHAR_PATTERN = r"[^A-Za-z0-9_-]"


@dataclass(frozen=True)
class _Manifest:
    """A table's data directories, oldest first, and the id of its last committed micro-batch.

    ``tiers`` maps each compacted directory to the number of times its rows have been compacted.
    """

    folders: list[str] = field(default_factory=list)
    batch: int = -1
    tiers: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Output:
    """A directory that stores a job's result tables.

    Streaming jobs pass their micro-batch id as ``batch``. A write is skipped if that batch is already
    committed to the table, so replays are idempotent.
    """

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Output:
        """Create a store in the session's shared directory, for callers that do not specify an output path."""
        return cls(spark, new_scratch_path(spark, prefix))

    def __truediv__(self, name: str) -> Output:
        return Output(self.spark, self.location(name))

    def location(self, name: str) -> str:
        """Return the path of ``name`` inside this store."""
        return f"{self.path.rstrip('/')}/{name}"

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        batch: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored data."""
        if not self.holds(name, batch):
            self._write(name, rows, batch, kept=0, partition_by=partition_by)
        stored = self.spark.read.schema(rows.schema).parquet(self.folders(name)[-1])
        return stored.select(*rows.columns) if partition_by else stored

    def append(self, name: str, rows: DataFrame, batch: int | None = None) -> None:
        """Append ``rows`` to the table.

        Tiered compaction keeps the directory count and write amplification logarithmic in the number of appends.
        """
        if not self.holds(name, batch):
            self._write(name, rows, batch)
        while len((manifest := self._manifest(name)).folders) >= _MAX_FOLDERS:
            tiers = {
                manifest.tiers.get(folder, 0)
                for folder in manifest.folders[-_MAX_FOLDERS:]
            }
            if len(tiers) > 1:
                return
            merged = self.spark.read.schema(rows.schema).parquet(
                *self.folders(name)[-_MAX_FOLDERS:]
            )
            self._write(
                name, merged, manifest.batch, kept=-_MAX_FOLDERS, tier=tiers.pop() + 1
            )

    def upsert(
        self, name: str, rows: DataFrame, keys: Sequence[str], batch: int | None = None
    ) -> None:
        """Upsert ``rows`` by ``keys``. Only the changes are written until the compaction threshold is reached."""
        if self.holds(name, batch):
            return
        self._write(name, rows, batch)
        if len(self.folders(name)) >= _MAX_FOLDERS:
            self._write(name, self.read(name, keys), batch, kept=0)

    def read(
        self, name: str, keys: Sequence[str] = (), schema: str | None = None
    ) -> DataFrame:
        """Read the current snapshot of the table.

        An upserted table requires its ``keys``. If ``schema`` is given, a missing table is read as empty.
        """
        folders = self.folders(name)
        if not folders:
            if schema is None:
                raise FileNotFoundError(
                    f"No table has been published at {self.location(name)}."
                )
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(
            schema or self.spark.read.parquet(folders[-1]).schema
        )
        if not keys or len(folders) == 1:
            return reader.parquet(*folders)
        versions = [
            reader.parquet(folder).withColumn("version_no", lit(i))
            for i, folder in enumerate(folders)
        ]
        return get_latest_rows(
            reduce(DataFrame.union, versions), keys, ["version_no"]
        ).select(*versions[0].columns[:-1])

    def exists(self, name: str) -> bool:
        """Return whether the table has at least one committed write."""
        return bool(self.folders(name))

    def holds(self, name: str, batch: int | None) -> bool:
        """Return whether this micro-batch is already committed to the table."""
        return batch is not None and batch <= self._manifest(name).batch

    def folders(self, name: str) -> list[str]:
        """Return the Parquet directories of the current snapshot. Any others can be cleaned up."""
        return [
            self.location(f"{name}/{folder}") for folder in self._manifest(name).folders
        ]

    def _write(
        self,
        name: str,
        rows: DataFrame,
        batch: int | None,
        kept: int | None = None,
        partition_by: Sequence[str] = (),
        tier: int = 0,
    ) -> None:
        """Write and commit a new directory, retaining the existing ``folders[:kept]`` and superseding the rest."""
        previous_manifest = self._manifest(name)
        previous_folders = previous_manifest.folders
        # An interrupted run may have left an orphaned directory that is not in the manifest.
        candidates = (
            f"{number:08d}"
            for number in count(
                int(previous_folders[-1]) + 1 if previous_folders else 1
            )
        )
        new_folder = next(
            candidate
            for candidate in candidates
            if not self._is_present(f"{name}/{candidate}")
        )
        rows.write.partitionBy(*partition_by).parquet(
            self.location(f"{name}/{new_folder}")
        )

        folders = [*previous_folders[:kept], new_folder]
        tiers = {
            folder: level
            for folder, level in {**previous_manifest.tiers, new_folder: tier}.items()
            if level and folder in folders
        }
        manifest = _Manifest(folders, -1 if batch is None else batch, tiers)
        for file_name in (_SPARE_MANIFEST, MANIFEST):
            file_system, path = resolve_hadoop_path(
                self.spark, self.location(f"{name}/{file_name}")
            )
            stream = file_system.create(path, True)
            try:
                stream.write(json.dumps(asdict(manifest)).encode())
            finally:
                stream.close()

    def _manifest(self, name: str) -> _Manifest:
        if not self._is_present(f"{name}/{MANIFEST}"):
            return _Manifest()
        try:
            return self._read_manifest(f"{name}/{MANIFEST}")
        except (json.JSONDecodeError, Py4JJavaError):
            return self._read_manifest(f"{name}/{_SPARE_MANIFEST}")

    def _read_manifest(self, name: str) -> _Manifest:
        file_system, path = resolve_hadoop_path(self.spark, self.location(name))
        stream = file_system.open(path)
        try:
            return _Manifest(**json.loads(stream.readAllBytes()))
        finally:
            stream.close()

    def _is_present(self, name: str) -> bool:
        file_system, path = resolve_hadoop_path(self.spark, self.location(name))
        return file_system.exists(path)


def safe_partition_column(name: str) -> Column:
    """Sanitize a free-text column for use as a partition value. Unsafe, overlong or empty values get an MD5 suffix."""
    sanitized = left(
        regexp_replace(name, _UNSAFE_CHAR_PATTERN, "_"),
        lit(_MAX_PARTITION_VALUE_LENGTH),
    )
    return when((sanitized == col(name)) & (sanitized != ""), sanitized).otherwise(
        concat_ws(".", sanitized, md5(name))
    )


def safe_partition_value(text: str) -> str:
    """Sanitize a Python string the same way as :func:`safe_partition_column`."""
    sanitized = re.sub(_UNSAFE_CHAR_PATTERN, "_", text)[:_MAX_PARTITION_VALUE_LENGTH]
    return (
        sanitized
        if sanitized == text != ""
        else f"{sanitized}.{hashlib.md5(text.encode()).hexdigest()}"
    )
