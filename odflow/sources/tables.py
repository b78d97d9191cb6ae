"""Input tables and the layered output tables.

Inputs are Parquet tables in one folder (``<folder>/<name>.parquet``). Outputs
live in a warehouse root as ``<root>/<layer>/<table>`` Parquet folders, so any
Hadoop-compatible store shared by the cluster can hold them. Each write goes
through Spark's file committer into a folder of its own, so a lost executor only
reruns its tasks, and becomes the table's current version in one step.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflow.session import small_parts, warehouse_root
from odflow.sources.versions import Version, VersionLog

LAYERS = ("bronze", "silver", "gold")
FOLDER_COLUMN = "in_folder"   # names the folders of one value each

# The raw trip export columns, in export order, with their Korean header names.
RAW_TRIP_COLUMNS = (
    ("service_date", "기준_날짜"),
    ("hhmm", "기준_시간대"),
    ("agg_basis", "집계_기준"),
    ("origin_id", "시작_대여소_ID"),
    ("origin_name", "시작_대여소명"),
    ("dest_id", "종료_대여소_ID"),
    ("dest_name", "종료_대여소명"),
    ("trip_count", "전체_건수"),
    ("total_minutes", "전체_이용_분"),
    ("total_meters", "전체_이용_거리"),
)
RAW_FIELDS = tuple(c for c, _ in RAW_TRIP_COLUMNS)
HEADER_TO_FIELD = {k: c for c, k in RAW_TRIP_COLUMNS}

RAW_TRIP_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_FIELDS])


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_files(folder: str, name: str) -> str:
    """A pattern for a file stream that matches just this table, whether it is one file or a folder of files.
    (A stream takes a plain path for a folder.)"""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def input_version(spark: SparkSession, folder: str, names) -> tuple:
    """What tells one state of input tables from another: their files' number, sizes, names and times."""
    files = [spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder.rstrip('/')}/{n}.parquet") for n in names]
    return tuple(tuple(f.agg(F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()) for f in files)


def read_raw_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Export CSV files of one column layout, every column as text.

    Columns are mapped by their header names, whatever the file's order; a
    byte-order mark and blanks around the names are dropped and the Korean names are renamed
    to the English column names once, here. A header that lacks one of the
    ten columns raises. Files of different layouts are read separately,
    since one CSV read applies the first file's header to all of them.
    """
    if encoding.upper().replace("-", "") != "UTF8":
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    df = (spark.read.option("header", True).option("inferSchema", False).option("encoding", encoding)
          .option("escape", "\"").option("enforceSchema", False).option("mode", "PERMISSIVE").csv(path))
    names = {c.lstrip("\ufeff").strip(): c for c in df.columns}
    missing = [k for _, k in RAW_TRIP_COLUMNS if k not in names]
    if missing:
        raise ValueError(f"export header lacks {missing}: {path}")
    return df.select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("source_file"),
                     *[F.col(f"`{names[k]}`").alias(c) for c, k in RAW_TRIP_COLUMNS])


def list_landing(spark: SparkSession, path: str) -> DataFrame:
    """The files of a landing folder as a table: path, file_name, size_bytes and
    modified_at. File contents are never read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(F.col("path"), F.element_at(F.split("path", "/"), -1).alias("file_name"),
                        F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))


class Lakehouse:
    """Layer tables under one root folder.

    A table is replaced, extended or cut in one step (see ``versions``). Earlier versions stay readable; what only
    they use is listed by ``superseded``, for the storage's own clean-up. The DataFrame that a write returns
    keeps showing the version it made, whatever others write meanwhile.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet", named: bool = True):
        self.spark = spark
        self.named = named
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.fmt = fmt

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def versions(self, layer: str, name: str) -> VersionLog:
        return VersionLog(self.spark, self.path(layer, name))

    def ensure_layers(self, layers=LAYERS) -> list[str]:
        """Create the layer namespaces if missing, each located under the root."""
        have = {d.name for d in self.spark.catalog.listDatabases()}
        for layer in layers:
            if layer not in have:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")
        return list(layers)

    def _store(self, df: DataFrame, table: str, by: str | Column | None, sort_within) -> list:
        """Write ``df`` to a new folder and list it, or its folder per value of ``by``, which is no part of the columns."""
        new, order = uuid.uuid4().hex, list(sort_within or ())
        if by is None:
            (df.sortWithinPartitions(*order) if order else df).write.format(self.fmt).save(f"{table}/{new}")
            return [[None, new]]
        df = df.withColumn(FOLDER_COLUMN, F.col(by) if isinstance(by, str) else by)
        df = df.sortWithinPartitions(FOLDER_COLUMN, *order) if order else df
        df.write.format(self.fmt).partitionBy(FOLDER_COLUMN).save(f"{table}/{new}")
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/{new}")
        names = [s.getPath().getName() for s in folder.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder) if s.isDirectory()]
        value = lambda name: None if name.endswith("__HIVE_DEFAULT_PARTITION__") else unquote(name.split("=", 1)[1])
        return [[value(n), f"{new}/{n}"] for n in sorted(names) if n.startswith(f"{FOLDER_COLUMN}=")]

    def write(self, df: DataFrame, layer: str, name: str, mode: str = "overwrite", by: str | Column | None = None,
              only_given: bool = False, sort_within: tuple[str, ...] | list[str] | None = None, tag: str | None = None,
              values: list[str | None] | None = None) -> DataFrame:
        """Write ``df`` as a layer table and return the new version as read back.

        ``mode`` is ``overwrite`` (replace the table) or ``append``. Rows with one value of ``by``, a column or an expression, share a folder. With
        ``only_given``, overwriting leaves the folders of other values as they are: just those of ``values`` are
        replaced, by default those that receive rows. A ``tag`` tells later runs what the version contains.
        """
        with small_parts(self.spark):
            new = self._store(df, self.path(layer, name), by, sort_within)
        given = set(values if values is not None else [v for v, _ in new])

        def change(last: Version | None) -> Version:
            kept = last.folders if last and mode == "append" else [
                f for f in last.folders if f[0] not in given] if last and only_given else []
            return Version(df.schema.jsonValue(), kept + new, tag)
        return self._changed(layer, name, change)

    def _changed(self, layer: str, name: str, change) -> DataFrame:
        version = self.versions(layer, name).commit(change)
        if self.named:
            self.register(layer, name, version)
        return self._rows(layer, name, version)

    def remove(self, layer: str, name: str, values) -> DataFrame:
        """The table without the folders of the given values; the rows of all others stay where they are."""
        gone = set(values)
        last = self.versions(layer, name).get()
        if not any(v in gone for v, _ in last.folders):
            return self._rows(layer, name, last)
        return self._changed(layer, name, lambda now: now.where(lambda v: v not in gone))

    def restore(self, layer: str, name: str, number: int) -> DataFrame:
        """Make the rows of an earlier version the current ones again, as a new version."""
        earlier = self.versions(layer, name).get(number)
        return self._changed(layer, name, lambda now: earlier)

    def superseded(self, layer: str, name: str, keep: int = 2) -> list[str]:
        """Folders that none of the last ``keep`` versions uses."""
        log = self.versions(layer, name)
        used = [{folder for _, folder in log.get(n).folders} for n in log.numbers()]
        return sorted(f"{self.path(layer, name)}/{f}" for f in set().union(*used[:-keep]) - set().union(*used[-keep:]))

    def register(self, layer: str, name: str, version: Version) -> None:
        """Make the table readable in SQL as ``layer.name``; the name follows the version and root written last."""
        schema = T.StructType.fromJson(version.columns)
        if version.folders:
            folders = ",".join(re.sub(r"([\\{},*?\[\]])", r"\\\1", f) for _, f in version.folders)
            place = f"{self.path(layer, name)}/{{{folders}}}" if len(version.folders) > 1 else f"{self.path(layer, name)}/{folders}"
            rows = ", ".join(f"`{c}`" for c in schema.names) + f" FROM {self.fmt}.`{place}`"
        else:
            rows = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema) + " WHERE false"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS SELECT {rows}")

    def _rows(self, layer: str, name: str, version: Version) -> DataFrame:
        schema = T.StructType.fromJson(version.columns)
        if not version.folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(self.fmt).schema(schema).load([f"{self.path(layer, name)}/{f}" for _, f in version.folders])

    def read(self, layer: str, name: str, number: int | None = None, values=None) -> DataFrame:
        """The table's current version or an earlier one; with ``values``, only from the folders of these."""
        version = self.versions(layer, name).get(number)
        if version is None:
            raise FileNotFoundError(f"table {layer}.{name} was never written under {self.root}")
        return self._rows(layer, name, version if values is None else version.where(set(values).__contains__))

    def reopen(self, layer: str, name: str) -> DataFrame:
        """The current version, which the table's name in SQL follows from now on, as after a write."""
        version = self.versions(layer, name).get()
        if self.named:
            self.register(layer, name, version)
        return self._rows(layer, name, version)

    def exists(self, layer: str, name: str) -> bool:
        """Whether the table has been written."""
        return bool(self.versions(layer, name).numbers())

    def tag(self, layer: str, name: str) -> str | None:
        """What the last write said that the table contains."""
        version = self.versions(layer, name).get()
        return version.tag if version else None


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
