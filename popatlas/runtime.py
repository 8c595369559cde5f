"""Session setup, shared scratch space, and helpers for materialisation, partitioning and parallel execution."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from popatlas.sources.files import HadoopFileSystem

SPLIT_BYTES = 128 * 2**20
MAX_ROWS_PER_TASK = 250_000

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def start_session(
    name: str = "popatlas", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project's default config; ``settings`` extends or overrides it."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out. It gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="popatlas-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch space, without creating it."""
    return f"{_scratch_scope.get() or get_shared_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect data staged within the block to a new scratch directory, and delete it on exit."""
    scratch_dir = new_scratch_folder(spark)
    token = _scratch_scope.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        HadoopFileSystem(spark).remove(scratch_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving its partitioning. The cheapest option for geometry."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(
    df: DataFrame, spark: SparkSession | None = None, folders: Sequence[str] = ()
) -> DataFrame:
    """Materialise ``df`` as a scratch Parquet table and read it back, by default in the same session.

    Unlike a checkpoint, a table has accurate size statistics. Spark can then tell whether it is small enough to
    broadcast, and size estimates do not compound across loop iterations. ``folders`` lists the partition
    columns; filters on them benefit from partition pruning.
    """
    scratch_dir = new_scratch_folder(df.sparkSession)
    df.write.option("parquet.enable.dictionary", False).parquet(
        scratch_dir, partitionBy=list(folders) or None
    )
    return (spark or df.sparkSession).read.schema(df.schema).parquet(scratch_dir)


def stage_and_count(df: DataFrame, condition: str = "true") -> tuple[DataFrame, int]:
    """Stage ``df`` and return it with the number of rows that match ``condition``."""
    staged_df = stage(df)
    return staged_df, staged_df.where(condition).count()


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows. Using Arrow makes it a local relation with a known size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def get_task_count(spark: SparkSession) -> int:
    """Return the number of partitions to use for a CPU-bound step."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it is read from a few small files; otherwise return it unchanged."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if HadoopFileSystem(spark).small_input(df, cores - 1, cores * SPLIT_BYTES)
        else df
    )


def repartition_by_key(
    df: DataFrame, key: str, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Hash-partition ``df``, which should be cheap to count, by ``key`` into at most about ``task_rows`` rows per task.

    Spark sizes tasks by compressed bytes. For narrow rows that means millions of rows per task, whose sorts and
    hash tables need many times the compressed size in memory.
    """
    return df.repartition(
        max(
            df.sparkSession.sparkContext.defaultParallelism, df.count() // task_rows + 1
        ),
        key,
    )


def run_in_parallel(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
