"""Keyed tables on plain Parquet with all-or-nothing commits.

Each write of a table goes to a new version folder; a commit appends one row to
the store's commit log naming the version of every table it covers. Readers use
the newest commit only, so a write that fails before its commit stays invisible,
and one commit can cover several tables at once (the star schema's three). A
commit may carry a batch id; committing the same id again does nothing, which
makes stream batches and reruns idempotent. One writer per store is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from strata.sources.paths import read_parquet_if_exists

COMMIT_SCHEMA = StructType([
    StructField("commit_id", LongType(), False),
    StructField("batch_id", StringType(), True),
    StructField("versions", MapType(StringType(), StringType()), False),
])


class VersionedStore:
    """A folder of versioned tables sharing one commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def _log(self) -> DataFrame | None:
        return read_parquet_if_exists(self.spark, self._log_path, COMMIT_SCHEMA)

    def latest(self):
        """The newest commit row, or None before the first commit."""
        log = self._log()
        if log is None:
            return None
        return log.orderBy(F.col("commit_id").desc()).limit(1).first()

    def has_batch(self, batch_id) -> bool:
        log = self._log()
        return log is not None and log.where(F.col("batch_id") == str(batch_id)).limit(1).count() > 0

    def version_path(self, table: str) -> str | None:
        row = self.latest()
        if row is None or table not in row.versions:
            return None
        return f"{self.root}/{table}/{row.versions[table]}"

    def read(self, table: str, schema: StructType | None = None) -> DataFrame | None:
        """The committed version of ``table``; an empty frame of ``schema`` (or None)
        when it was never committed."""
        path = self.version_path(table)
        if path is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)

    def read_parts(self, table: str, schema: StructType, parts=None) -> DataFrame:
        """The committed parts of a table stored in parts (see ``commit``): all of
        them, or only those in ``parts``. Parts never written read as empty."""
        row = self.latest()
        prefix = f"{table}#"
        paths = []
        if row is not None:
            wanted = None if parts is None else {str(p) for p in parts}
            for name, version in row.versions.items():
                if name.startswith(prefix) and (wanted is None or name[len(prefix):] in wanted):
                    paths.append(f"{self.root}/{table}/{version}")
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def commit(self, tables: dict[str, DataFrame], batch_id=None, sort_by: dict[str, list[str]] | None = None,
               parts: dict[str, tuple[DataFrame, str, list]] | None = None,
               notes: dict[str, str] | None = None) -> bool:
        """Write every table to a new version and publish them in one commit.

        ``parts`` replaces only some parts of a table kept in parts:
        ``{table: (rows, part_column, touched_parts[, filled_parts])}`` writes
        ``rows`` (holding the touched parts only) as new versions of those parts;
        a touched part left without rows is dropped, and untouched parts keep
        their versions. ``filled_parts``, when the caller knows them, saves the
        pass that finds which touched parts received rows.

        ``notes`` are kept with the commit and the ones after it.

        Returns False (and writes nothing) when ``batch_id`` was committed before.
        Tables not named keep their committed version.
        """
        if batch_id is not None and self.has_batch(batch_id):
            return False
        latest = self.latest()
        versions = dict(latest.versions) if latest is not None else {}
        for name, df in tables.items():
            version = f"v-{uuid.uuid4().hex}"
            keys = (sort_by or {}).get(name)
            out = df.sortWithinPartitions(*keys) if keys else df
            out.write.mode("errorifexists").parquet(f"{self.root}/{name}/{version}")
            versions[name] = version
        for name, spec in (parts or {}).items():
            df, part_col, touched = spec[:3]
            version = f"v-{uuid.uuid4().hex}"
            df.write.mode("errorifexists").partitionBy(part_col).parquet(f"{self.root}/{name}/{version}")
            if len(spec) > 3:
                filled = {str(p) for p in spec[3]}
            else:
                # Which touched parts received rows, from the folders just written.
                written = read_parquet_if_exists(self.spark, f"{self.root}/{name}/{version}")
                filled = set() if written is None else {str(r[0]) for r in written.select(part_col).distinct().collect()}
            for part in touched:
                versions.pop(f"{name}#{part}", None)
                if str(part) in filled:
                    versions[f"{name}#{part}"] = f"{version}/{part_col}={part}"
        versions.update(notes or {})
        commit_id = (latest.commit_id + 1) if latest is not None else 0
        row = [(commit_id, None if batch_id is None else str(batch_id), versions)]
        self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path)
        return True

    def append(self, table: str, rows: DataFrame, batch_id: str, partition_by: str | None = None) -> None:
        """Add rows to a table that only grows. They count once ``batch_id`` is committed, so
        the rows of an attempt that failed before its commit are never read. Later reads with a
        filter on ``partition_by`` open only the matching folders."""
        writer = rows.withColumn("_batch", F.lit(batch_id)).write.mode("append")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(f"{self.root}/{table}")

    def appended(self, table: str, schema: StructType, since: int = 0) -> DataFrame:
        """The rows appended under commits from number ``since`` on."""
        stored = StructType([*schema.fields, StructField("_batch", StringType())])
        rows, log = read_parquet_if_exists(self.spark, f"{self.root}/{table}", stored), self._log()
        if rows is None or log is None:
            return self.spark.createDataFrame([], schema)
        done = log.where(F.col("commit_id") >= since).select(F.col("batch_id").alias("_batch"))
        return rows.join(done, "_batch", "left_semi").drop("_batch")


def upsert(target: DataFrame | None, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``rows`` replace target rows with the same key whole; other target rows stay."""
    if target is None:
        return rows
    return target.join(rows.select(*keys), keys, "left_anti").unionByName(rows)


def stamp_updates(target: DataFrame | None, rows: DataFrame, keys: list[str], now,
                  stamp_col: str = "last_update") -> DataFrame:
    """Upsert ``rows`` and set ``stamp_col`` to ``now`` on every inserted or updated row."""
    stamped = rows.withColumn(stamp_col, F.lit(now).cast("timestamp"))
    return upsert(target, stamped, keys)
