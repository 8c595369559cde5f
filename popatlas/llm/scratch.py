"""Materialise intermediate results to scratch tables, for stages that shuffle corpus-sized data."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from popatlas.runtime import new_scratch_folder, temporary_scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` as compressed Parquet to the shared scratch folder, delete its shuffle files, and read it back."""
    return _write_and_reload(df, new_scratch_folder(df.sparkSession))


def materialise_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build_fn``, then delete the intermediate scratch tables it created."""
    folder = new_scratch_folder(spark)
    with temporary_scratch(spark):
        return _write_and_reload(build_fn(), folder)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    with _shuffle_cleanup_enabled(spark):
        df.write.option("parquet.enable.dictionary", False).parquet(
            folder, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup; otherwise Spark keeps the files until garbage collection."""
    with _lock:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
