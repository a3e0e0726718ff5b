"""Layer tables on plain Parquet: append, rewrite and replace one version.

New rows are written in Spark's append mode. A table that is recomputed as a
whole goes to a fresh snapshot folder, since Parquet cannot be rewritten
while it is read; readers take the newest finished snapshot. Tables of model
versions are partitioned by version, and replacing one overwrites only its
partition. One writer per table is assumed, and old snapshots stay until the
owner's retention policy removes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listinglake.schemas import LAYER_TABLES

# Tables stored in one partition per value of a column. The files keep the column itself: a folder
# name cannot tell an empty string from null, so it comes from a derived column.
VERSION_FOLDER = "version_folder"
PARTITIONED_BY = {"price_predictions": "model_version", "feature_importance": "model_version"}


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan Parquet at ``path`` with a declared schema; empty when nothing is stored."""
    if not path_exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


class LayerStore:
    """The layer tables kept under one root folder, one sub-folder per table."""

    def __init__(self, spark: SparkSession, root: str, initial: dict[str, str] | None = None):
        """``initial`` maps table names to existing Parquet paths that hold a
        table's contents until the store's first rewrite of it; they are
        read in place, never copied or changed by appends."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = dict(initial or {})

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint_path(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def _snapshots(self, name: str) -> list[str]:
        """Snapshot folders from old to new, unfinished ones included."""
        fs, folder = _fs_path(self.spark, self.table_path(name))
        found = fs.listStatus(folder) if fs.exists(folder) else []
        return sorted(s.getPath().toString() for s in found if s.getPath().getName().startswith("snapshot-"))

    def _current(self, name: str) -> str | None:
        """The newest finished snapshot, if the table was ever written as a whole."""
        finished = (s for s in reversed(self._snapshots(name)) if path_exists(self.spark, f"{s}/_SUCCESS"))
        return next(finished, None)

    def _writer(self, name: str, df: DataFrame, mode: str) -> DataFrameWriter:
        rows = conform(df, LAYER_TABLES[name])
        if name not in PARTITIONED_BY:
            return rows.write.mode(mode)
        folder = F.coalesce(F.concat(F.lit("version "), PARTITIONED_BY[name]), F.lit("none"))
        return rows.withColumn(VERSION_FOLDER, folder).write.mode(mode).partitionBy(VERSION_FOLDER)

    def read(self, name: str) -> DataFrame:
        """The table with its declared schema; empty when nothing is stored yet."""
        current = self._current(name)
        paths = [current] if current else [*filter(None, [self.initial.get(name)]), f"{self.table_path(name)}/added"]
        return reduce(DataFrame.union, (read_parquet(self.spark, p, LAYER_TABLES[name]) for p in paths))

    def append(self, name: str, df: DataFrame) -> None:
        """Add ``df``'s rows; existing rows, duplicates included, stay as they are."""
        self._writer(name, df, "append").parquet(self._current(name) or f"{self.table_path(name)}/added")

    def rewrite(self, name: str, df: DataFrame) -> None:
        """Make ``df`` (usually computed from the table itself) the table's contents."""
        last = self._snapshots(name)[-1:]
        number = int(last[0].rsplit("-", 1)[1]) + 1 if last else 0
        self._writer(name, df, "errorifexists").parquet(f"{self.table_path(name)}/snapshot-{number:09d}")

    def replace_where(self, name: str, rows: DataFrame, column: str, value) -> None:
        """Replace every row whose ``column`` equals ``value`` by ``rows``, which have that value too.

        Other rows are kept unchanged. With no new rows nothing is deleted.
        """
        if rows.isEmpty():
            return
        current = self._current(name)
        if current and PARTITIONED_BY.get(name) == column:
            self._writer(name, rows.where(F.col(column).eqNullSafe(F.lit(value))), "overwrite").option(
                "partitionOverwriteMode", "dynamic").parquet(current)
            return
        others = self.read(name).where(~F.col(column).eqNullSafe(F.lit(value)))
        self.rewrite(name, others.union(conform(rows, LAYER_TABLES[name])))
