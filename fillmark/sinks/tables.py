"""Partitioned Parquet tables that jobs replace or merge into partition by partition.

Parquet tables have neither ``DELETE`` nor keys, so a day is replaced by
overwriting its partition. Three traps shape the helpers:

* the overwrite mode is named on each write, never in the session, where another
  job could change it in between and clear every other partition;
* an overwrite with no rows for a partition leaves that partition's old rows,
  so partitions that must end up empty are overwritten one by one;
* an overwrite whose query fails loses the old partition, so new content is
  first written to a staging folder, validated there, and only then copied
  over the live partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillmark.session import run_dir


class ValidationError(Exception):
    """Raised when staged rows fail a check; nothing has been replaced."""


def _folder_value(value) -> str:
    """A partition value as it stands in folder names."""
    return "__HIVE_DEFAULT_PARTITION__" if value is None else quote(str(value), safe=" !$&()+,-.;@_~")


def _one_of(column: str, values: Iterable) -> Column:
    """Whether a column has one of some literal values, null included."""
    values = set(values)
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


class PartitionedTable:
    """A Parquet table at ``location`` partitioned by ``partition_by``."""

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType, partition_by: Sequence[str]):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self.data_columns = [f.name for f in schema.fields if f.name not in self.partition_by]
        self.columns = self.data_columns + self.partition_by
        self._typed = T.StructType([schema[c] for c in self.columns])
        self._staging: set[str] = set()
        # An append without rows creates the folder and changes nothing in an existing one.
        self._write(spark.createDataFrame([], self._typed), "append")

    def _write(self, rows: DataFrame, mode: str) -> None:
        (rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_by).parquet(self.location))

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._typed).parquet(self.location)

    def stage(self, df: DataFrame, job: str = "stage") -> DataFrame:
        """Write ``df`` (table columns) to a fresh staging folder and return it read back.

        :meth:`replace_partitions` deletes the folder; rows that were refused stay there for inspection.
        """
        path = run_dir(self.spark, job)
        self._staging.add(path)
        df.select(*[F.col(c).cast(self.schema[c].dataType) for c in self.columns]).write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(T.StructType([self.schema[c] for c in self.columns])).parquet(path)

    def replace_partitions(self, staged: DataFrame, partitions: Iterable[dict]) -> None:
        """Make each listed partition hold exactly the staged rows that fall in it.

        ``staged`` comes from :meth:`stage`, and every staged row must fall in a
        listed partition. Its staging folder is deleted afterwards, so ``staged``
        cannot be read again.
        """
        partitions = [dict(p) for p in partitions]
        if not partitions:
            return
        # Rows of a partition meet in few tasks, so it gets few files; large ones are split by size.
        self._write(staged.select(*self.columns).hint("rebalance", *self.partition_by), "overwrite")
        present = {tuple(r) for r in staged.select(*self.partition_by).distinct().collect()}
        nothing = self.spark.createDataFrame([], T.StructType([self.schema[c] for c in self.data_columns]))
        for p in partitions:
            if tuple(p[c] for c in self.partition_by) not in present:
                folder = "/".join(f"{c}={_folder_value(p[c])}" for c in self.partition_by)
                nothing.write.mode("overwrite").parquet(f"{self.location}/{folder}")
        self._delete_staging(staged)

    def _delete_staging(self, staged: DataFrame) -> None:
        """Delete the folders under ``staged`` that this table made."""
        files = staged.inputFiles()
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in [p for p in self._staging if any(f"/{p.rsplit('/', 1)[1]}/" in f for f in files)]:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
            self._staging.remove(path)

    def read_partitions(self, column: str, values: Iterable) -> DataFrame:
        """The rows whose partition ``column`` is one of ``values``; other partitions are not listed or read.

        Literal values prune the scan; a join with a table of them would read everything.
        """
        return self.read().where(_one_of(column, values))

    def merge(self, updates: DataFrame, combine: Callable[[DataFrame], DataFrame], job: str = "merge") -> None:
        """Merge ``updates`` into the partitions they touch: ``combine(existing ∪ updates)`` replaces them.

        Only the touched partitions are read and rewritten; without updates nothing happens.
        """
        touched = [tuple(r) for r in updates.select(*self.partition_by).distinct().collect()]
        if not touched:
            return
        existing = self.read()
        for c, values in zip(self.partition_by, zip(*touched)):
            existing = existing.where(_one_of(c, values))
        merged = combine(existing.select(*self.columns).unionByName(updates.select(*self.columns)))
        staged = self.stage(merged, job)
        self.replace_partitions(staged, [r.asDict() for r in staged.select(*self.partition_by).distinct().collect()])


def require_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise :class:`ValidationError` when a key is null or held by more than one row."""
    nulls = df.where(" OR ".join(f"`{k}` IS NULL" for k in keys)).limit(1).count()
    if nulls:
        raise ValidationError(f"{what}: null key in {list(keys)}")
    dups = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dups:
        raise ValidationError(f"{what}: repeated key {list(keys)}")


def require_schema(df: DataFrame, schema: T.StructType, what: str) -> None:
    have = {f.name: f.dataType for f in df.schema.fields}
    for f in schema.fields:
        if have.get(f.name) != f.dataType:
            raise ValidationError(f"{what}: column {f.name} is {have.get(f.name)}, expected {f.dataType}")
