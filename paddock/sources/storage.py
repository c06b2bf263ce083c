"""Where jobs keep what they write, and the writes themselves.

A *warehouse* is three layer roots (raw, processed, presentation) below one
base path. Jobs take the base path as an argument; ``shared_root`` derives a
fresh one from the session's ``spark.checkpoint.dir``, the folder a cluster
shares between all executors.

Writes are plain Parquet. Incremental tables are partitioned so that a
delivery rewrites only the partitions it touches, using dynamic partition
overwrite on the table path.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark) or fallback
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def shared_root(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the session's shared checkpoint folder."""
    base = checkpoint_root(spark)
    if not base:
        raise ValueError(
            "spark.checkpoint.dir is not set; pass an explicit warehouse path "
            "on storage every executor can reach"
        )
    ensure_checkpoint_dir(spark, base)
    return f"{base}/paddock/{name}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Warehouse:
    """Layer roots of one warehouse.

    ``race_bucket_width`` sets how many consecutive race ids share a fact
    partition; ``width`` races per folder keeps the folder count at
    ``races / width`` however many races a table holds.
    """

    base: str
    race_bucket_width: int = 25

    @property
    def raw(self) -> str:
        return f"{self.base}/raw"

    @property
    def processed(self) -> str:
        return f"{self.base}/processed"

    @property
    def presentation(self) -> str:
        return f"{self.base}/presentation"

    @property
    def quarantine(self) -> str:
        return f"{self.base}/quarantine"

    @property
    def state(self) -> str:
        return f"{self.base}/_state"

    def processed_path(self, table: str) -> str:
        return f"{self.processed}/{table}"

    def presentation_path(self, table: str) -> str:
        return f"{self.presentation}/{table}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds committed files; those of a write under way lie in a hidden folder."""
    if not path_exists(spark, path):
        return False
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(s.getPath().getName()[0] not in "_." for s in fs.listStatus(hpath)) or path_exists(spark, f"{path}/_SUCCESS")


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``, in order."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the ``column=value`` folders directly below ``path``."""
    prefix = f"{column}="
    return [name[len(prefix):] for name in folders(spark, path) if name.startswith(prefix)]


def _write_counted(df: DataFrame, mode: str, path: str, partition_by: list[str] | None) -> int:
    """Overwrite partitions of a table folder; returns how many rows were written, without a second pass over them."""
    # The count comes last before the write: below a shuffle, it would be lost where there are no rows.
    counted = Observation()
    writer = df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("partitionOverwriteMode", mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return counted.get["rows"]


def overwrite_path(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Full refresh of a table folder, partitions that have no new rows included; returns its rows."""
    return _write_counted(df, "static", path, partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> int:
    """Rewrite only the partitions that ``df`` has rows for, and return these; others keep their files.

    The rows are rebalanced by the partition columns first, so each touched
    partition is written by a few tasks, and a hot partition is split by
    adaptive execution instead of landing in one task. An empty ``df``
    changes nothing.
    """
    return _write_counted(df.hint("rebalance", *partition_by), "dynamic", path, partition_by)


def clear_partitions(spark: SparkSession, path: str, column: str, values: list, ddl: str) -> None:
    """Leave no rows in the partitions of these values, which an overwrite without rows for them would keep."""
    for value in values:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        spark.createDataFrame([], ddl).drop(column).coalesce(1).write.mode("overwrite").parquet(f"{path}/{column}={name}")


def name_table(spark: SparkSession, name: str, source: str, ddl: str, refresh: bool = False) -> None:
    """Make a stored table readable as ``name``, with its declared columns only.

    ``source`` is what to select from: a folder as ``parquet.`<path>` `` or a
    query in brackets. The name is a view, so it always shows the rows now
    stored and hides columns that only lay out the files.
    """
    columns = ", ".join("CAST(`{0}` AS {1}) AS `{0}`".format(*c.strip().split(" ", 1)) for c in ddl.split(","))
    create = "CREATE OR REPLACE VIEW" if refresh else "CREATE VIEW"
    spark.sql(f"{create} {name} AS SELECT {columns} FROM {source}")


def read_table(spark: SparkSession, path: str, ddl: str | None = None) -> DataFrame:
    """Read a stored Parquet table, with its declared schema when given."""
    reader = spark.read.format("parquet")
    if ddl:
        reader = reader.schema(ddl)
    return reader.load(path)
