"""File system helpers for any storage that Spark can access."""

from urllib.parse import quote, unquote

import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _call(self, method: str, location: str, *args):
        path = self._path(location)
        return getattr(path.getFileSystem(self._configuration), method)(path, *args)

    def exists(self, location: str) -> bool:
        return self._call("exists", location)

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._call("getContentSummary", location).getLength()

    def small_input(self, df: DataFrame, max_files: int, max_bytes: int) -> bool:
        """Return whether ``df`` is file-based and its input is within ``max_files`` and ``max_bytes``."""
        # Keep the list in the JVM, since a large table has millions of files.
        paths = df._jdf.inputFiles()
        return (
            0 < len(paths) <= max_files
            and sum(self.size(unquote(path)) for path in paths) <= max_bytes
        )

    def qualified(self, location: str) -> str:
        """Return the fully qualified URI of an existing path."""
        return self._call("getFileStatus", location).getPath().toString()

    def modified(self, location: str) -> int:
        return self._call("getFileStatus", location).getModificationTime()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName() for status in self._call("listStatus", directory)
        )

    def folders(self, directory: str) -> list[str]:
        """Return the names of the partition directories (``column=value``) in a directory."""
        return [
            status.getPath().getName()
            for status in self._call("globStatus", f"{directory}/*=*")
        ]

    def make_folder(self, location: str) -> None:
        self._call("mkdirs", location)

    def remove(self, directory: str) -> None:
        """Recursively delete a scratch directory created by this run."""
        self._call("delete", directory, True)

    def touch(self, location: str) -> None:
        self._call("create", location).close()


def open_task_file_system(location: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a location, since Python workers cannot use the Hadoop API."""
    return FileSystem.from_uri(quote(location.replace("s3a://", "s3://"), safe="/:@"))


def write_files(df: DataFrame, directory: str) -> DataFrame:
    """Lazily write each row's ``content`` to ``file_name`` in ``directory``, replacing the column with ``n_bytes``."""
    hadoop_fs = HadoopFileSystem(df.sparkSession)
    hadoop_fs.make_folder(directory)
    location = hadoop_fs.qualified(directory)

    def write_batches(batches):
        file_system, path = open_task_file_system(location)
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                file_system.create_dir(f"{path}/{name}".rpartition("/")[0])
                with file_system.open_output_stream(f"{path}/{name}") as file:
                    file.write(content.as_buffer())
            yield batch.drop_columns(["content"]).append_column(
                "n_bytes", pc.binary_length(batch["content"])
            )

    return df.mapInArrow(
        write_batches,
        df.selectExpr("* EXCEPT (content)", "length(content) AS n_bytes").schema,
    )
