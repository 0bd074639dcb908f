"""Reading raw tables by name from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens.sources.csv import read_csv
from marketlens.sources.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def csv_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.csv"


def check_schema(actual: StructType, declared: StructType, name: str) -> None:
    """Fail when a declared column is missing or has another type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


# Stored tables whose schema was already checked: (path, size, modification
# time) -> declared schema. A rewritten table has a new size or time and is
# checked again.
_CHECKED: dict[tuple[str, int, int, str], StructType] = {}


def _file_key(spark: SparkSession, path: str) -> tuple[str, int, int] | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    status = fs.getFileStatus(p)
    if status.isDirectory():
        summary = fs.getContentSummary(p)
        return (path, summary.getLength(), status.getModificationTime())
    return (path, status.getLen(), status.getModificationTime())


def read_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Read one stored table, checked against its declared schema.

    A folder without ``name.parquet`` may hold ``name.csv``, a headed CSV file
    or folder of files, instead.

    The first read of a file compares its stored schema with the declared
    one and fails on a missing column or another type; later reads of the
    unchanged file apply the declared schema directly, skipping the footer
    read. Only the declared columns are selected, in declared order, so
    later projections prune the Parquet scan to what a plan uses.
    """
    path = table_path(base_dir, name)
    declared = schema if schema is not None else RAW_SCHEMAS.get(name)
    if declared is None:
        return spark.read.parquet(path)
    key = _file_key(spark, path)
    if key is None and _file_key(spark, csv_path(base_dir, name)) is not None:
        return read_csv(spark, csv_path(base_dir, name), declared)
    cache_key = key + (declared.json(),) if key is not None else None
    if cache_key is not None and cache_key in _CHECKED:
        return spark.read.schema(declared).parquet(path)
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, name)
    if cache_key is not None:
        _CHECKED[cache_key] = declared
    return df.select(*declared.fieldNames())


class Tables(Mapping):
    """Lazily read raw tables of one folder, each at most once per instance."""

    def __init__(self, spark: SparkSession, base_dir: str, names: Iterable[str] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._names = tuple(names) if names is not None else tuple(RAW_SCHEMAS)
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def load_tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)
