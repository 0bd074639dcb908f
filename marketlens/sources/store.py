"""A folder of named tables, each a series of immutable Parquet versions.

A job never overwrites a table in place: it writes a new version folder and
the version counts once Spark's job commit has written its ``_SUCCESS``
marker. Readers take the newest committed version. A run that stops part-way
therefore leaves only uncommitted folders (ignored) or whole committed
tables, never a table mixing rows of two runs, and rerunning simply commits
newer versions.

Each version name carries a fingerprint of what it was computed from, so a
rerun over unchanged inputs can reuse a committed version instead of
recomputing it. It also tells how the rows are bucketed, if they are, so any
later session joins them without a shuffle. Works on any Hadoop-compatible file system (local, HDFS,
object stores), through the session's Hadoop configuration.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import __version__

VERSION_PREFIX = "v="
COMMIT_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def input_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """``(file, length, modified)`` of all files under those of ``paths`` that
    exist: paths without scheme and host, bytes, and milliseconds."""
    there = [path for path in paths if _exists(spark, path)]
    if not there:
        return spark.createDataFrame([], "file string, length long, modified long")
    # Without the content column Spark lists files but opens none.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(there)
    return files.select(_plain_path("path").alias("file"), "length", F.unix_millis("modificationTime").alias("modified"))


def _plain_path(path: Column | str) -> Column:
    return F.regexp_replace(path, "^[A-Za-z][^:/]*:(//[^/]*)?", "")


def path_fingerprints(spark: SparkSession, inputs: Mapping[str, Iterable[str]], salt: str = "") -> dict[str, str]:
    """For each name, a hash of the files under its paths: names, sizes and
    modification times. Files are counted and hashed by one Spark job."""
    listed = [input_files(spark, paths).select(F.lit(name).alias("name"), "*") for name, paths in inputs.items()]
    seen = F.xxhash64("file", "length", "modified")
    marks = reduce(DataFrame.union, listed).groupBy("name").agg(
        F.count(F.lit(1)), F.bit_xor(seen), F.bit_xor(F.xxhash64(F.lit(1), "file", "length", "modified"))
    )
    found = {row["name"]: tuple(row)[1:] for row in marks.collect()}
    return {
        name: hashlib.sha256(f"{salt}:{name}:{found.get(name)}".encode()).hexdigest()[:16] for name in inputs
    }


def path_fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash of the files under ``paths``."""
    return path_fingerprints(spark, {"": list(paths)})[""]


def _lost_files(spark: SparkSession, folder: str, path: str) -> bool:
    """Whether files that the stream in ``folder`` has read are gone from
    ``path`` or were rewritten since."""
    log = f"{folder}/checkpoint/sources/0"
    if not _exists(spark, log):
        return False
    entries = spark.read.text(log).select(F.from_json("value", "path string, timestamp long").alias("read"))
    entries = entries.filter("read.path is not null").select(
        # The log holds encoded paths, in which a plus sign stands for itself.
        F.url_decode(F.replace(_plain_path("read.path"), F.lit("+"), F.lit("%2B"))).alias("file"),
        F.col("read.timestamp").alias("modified"),
    )
    return not entries.join(input_files(spark, [path]), ["file", "modified"], "left_anti").isEmpty()


def job_folder(spark: SparkSession, root: str, job: str, path: str, joined: Sequence[str] = ()) -> str:
    """The folder of a job over the table at ``path``, the same on every call,
    so a later run continues an earlier one.

    A table that is a folder may gain files and stays the same input; once files
    that the job has read are gone or rewritten, it gets a new folder. A table
    that is one file is a new input once rewritten, and so is any change of the
    ``joined`` tables, the paths of what the rows are joined to.
    """
    fs, p = _fs(spark, path)
    key = f"{__version__}|{path}"
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        status = fs.getFileStatus(p)
        key += f"|{status.getLen()}|{status.getModificationTime()}"
    if joined:
        key += f"|{path_fingerprint(spark, joined)}"
    first = folder = f"{root.rstrip('/')}/{job}/{hashlib.sha256(key.encode()).hexdigest()[:16]}"
    turn = 1
    while _exists(spark, f"{first}-{turn}"):
        folder = f"{first}-{turn}"
        turn += 1
    return f"{first}-{turn}" if _lost_files(spark, folder, path) else folder


def _table_name() -> str:
    return f"marketlens_{uuid.uuid4().hex}"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class TableStore:
    """Named, versioned Parquet tables under one root folder.

    ``keep`` limits how many of the versions that this object wrote stay for
    each table; versions of other runs are never removed.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._written: dict[str, list[str]] = {}

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def tables(self, prefix: str = "") -> list[str]:
        """Names of the tables directly under ``prefix`` (a folder of tables)."""
        base = f"{self.root}/{prefix}".rstrip("/")
        fs, p = _fs(self.spark, base)
        if not fs.exists(p):
            return []
        names = []
        for status in fs.listStatus(p):
            if status.isDirectory() and not status.getPath().getName().startswith(VERSION_PREFIX):
                child = status.getPath().getName()
                names.append(f"{prefix.rstrip('/')}/{child}" if prefix else child)
        return sorted(names)

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        fs, p = _fs(self.spark, self.table_dir(name))
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith(VERSION_PREFIX):
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, COMMIT_MARKER)
                if fs.exists(marker):
                    found.append(child.toString())
        return sorted(found, key=lambda s: s.rsplit("/", 1)[-1])

    def latest(self, name: str) -> str | None:
        versions = self.versions(name)
        return versions[-1] if versions else None

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    @staticmethod
    def fingerprint_of(version_path: str) -> str | None:
        parts = version_path.rsplit("/", 1)[-1][len(VERSION_PREFIX):].split("-")
        return parts[1] if len(parts) >= 3 else None

    def write(
        self,
        name: str,
        df: DataFrame,
        fingerprint: str = "none",
        reuse: bool = False,
        partition_by: Sequence[str] = (),
        bucket_by: str | None = None,
    ) -> str:
        """Commit ``df`` as a new version of ``name`` and return its path.

        With ``reuse``, a committed version whose fingerprint matches is
        returned instead of writing again. ``bucket_by`` names a column whose
        hash deals the rows out to sorted files, as many as the session has
        shuffle partitions. Tables bucketed alike are joined and grouped by that
        column where they lie.
        """
        if reuse:
            current = self.latest(name)
            if current is not None and self.fingerprint_of(current) == fingerprint:
                return current
        version = f"{VERSION_PREFIX}{int(time.time() * 1000):013d}-{fingerprint}-{uuid.uuid4().hex[:8]}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if bucket_by:
            version += f"-{buckets}-{bucket_by}"
            df = df.repartition(buckets, bucket_by)
        path = f"{self.table_dir(name)}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            # Spark buckets only tables it has a name for; the name isn't needed again.
            table = _table_name()
            writer.bucketBy(buckets, bucket_by).sortBy(bucket_by).saveAsTable(table, format="parquet", path=path)
            self.spark.sql(f"DROP TABLE {table}")
        else:
            writer.parquet(path)
        fs, p = _fs(self.spark, path)
        written = self._written.setdefault(name, [])
        written.append(path)
        while self.keep and len(written) > self.keep:
            fs.delete(_fs(self.spark, written.pop(0))[1], True)
        return fs.makeQualified(p).toString()

    def read(self, name: str) -> DataFrame:
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of table {name} under {self.root}")
        return self.read_version(path)

    def read_version(self, path: str) -> DataFrame:
        df = self.spark.read.parquet(path)
        bucketed = path.rstrip("/").rsplit("/", 1)[-1].split("-", 4)[3:]
        if not bucketed:
            return df
        buckets, column = bucketed
        table = _table_name()
        columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in df.schema)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{location}' "
            f"CLUSTERED BY ({_quoted(column)}) SORTED BY ({_quoted(column)}) INTO {buckets} BUCKETS"
        )
        df = self.spark.table(table)
        # The frame keeps the files and how they are bucketed.
        self.spark.sql(f"DROP TABLE {table}")
        return df
