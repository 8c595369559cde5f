"""Read input tables with their declared schemas.

A source directory stores each table as ``<name>.parquet``, either a file or a directory. The output directory of an
upstream job is also a valid source, so jobs can be chained.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from popatlas.schemas import ELEMENT_TABLES, TABLE_SCHEMAS
from popatlas.sources.files import HadoopFileSystem
from popatlas.sources.store import Store

FEATURE_TABLES = ["map_polygons", "map_points"]


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table from a source directory."""
    path = _path(source, name)
    if HadoopFileSystem(spark).exists(path):
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return Store(spark, source).read(name, TABLE_SCHEMAS[name])


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    """Return whether the table exists in either of the locations that ``read_table`` checks."""
    return (
        HadoopFileSystem(spark).exists(_path(source, name))
        or Store(spark, source).snapshot(name) is not None
    )


def read_elements(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the raw nodes, ways and relations, including duplicates and older versions."""
    return tuple(read_table(spark, source, name) for name in ELEMENT_TABLES.values())


def read_features(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Read the polygon and point tables."""
    return read_table(spark, source, "map_polygons"), read_table(
        spark, source, "map_points"
    )


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory. Using a glob lets the path match a single file as well.
    return reader.parquet(f"{source}/{{{name}}}.parquet")


def validate_schema(spark: SparkSession, source: str, name: str) -> None:
    """Raise if a declared column is missing or has the wrong type. The Parquet reader would silently return nulls."""
    path = _path(source, name)
    df = (
        spark.read.parquet(path)
        if HadoopFileSystem(spark).exists(path)
        else Store(spark, source).read(name)
    )
    actual_types = {
        column: dtype.replace("timestamp_ntz", "timestamp")
        for column, dtype in df.dtypes
    }
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(TABLE_SCHEMAS[name])
    }
    mismatches = [
        f"{column} {dtype}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if mismatches:
        raise ValueError(
            f"Table {name} in {source} must have the columns: {', '.join(mismatches)}"
        )


def fingerprint(
    spark: SparkSession, source: str, table_names: list[str], *settings
) -> str:
    """Return a short hash that changes whenever any of the tables or settings change."""
    file_system = HadoopFileSystem(spark)
    table_versions = [
        (
            (file_system.size(path), file_system.modified(path))
            if file_system.exists(path := _path(source, name))
            else Store(spark, source).snapshot(name)
        )
        for name in table_names
    ]
    return hashlib.sha256(repr((table_versions, settings)).encode()).hexdigest()[:16]


def _path(source: str, name: str) -> str:
    return f"{source}/{name}.parquet"
