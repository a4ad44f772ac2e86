"""Small control files and scratch space on the cluster's shared storage.

Paths are resolved through the Hadoop FileSystem API, so any URI scheme that Spark can read is supported.
"""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from docforge.errors import ConfigError, PublishError
from docforge.session import session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Without this, Spark keeps a finished write's shuffle files until the next garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ControlFileStore:
    """Reads and creates control files: configurations, mappings and commit records."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsc.hadoopConfiguration()

    def locate(self, path: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        file_system, hadoop_path = self.locate(path)
        return file_system.exists(hadoop_path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and folders that match a glob pattern."""
        file_system, hadoop_path = self.locate(pattern)
        return sorted(
            status.getPath().getName()
            for status in file_system.globStatus(hadoop_path) or ()
        )

    def read_text(self, path: str) -> str:
        file_system, hadoop_path = self.locate(path)
        stream = file_system.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode("utf-8"))

    def create(self, path: str, content: bytes) -> None:
        """Create ``path`` atomically, so that readers never see a partially written file."""
        temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
        file_system, hadoop_path = self.locate(temp_path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, destination: str) -> None:
        """Rename a file or folder. Raise ``PublishError`` if another run has already created ``destination``."""
        file_system, hadoop_path = self.locate(destination)
        if file_system.exists(hadoop_path):
            raise PublishError(f"another run has written {destination} in the meantime")
        file_system.mkdirs(hadoop_path.getParent())
        if not file_system.rename(self._path(source), hadoop_path):
            raise PublishError(f"cannot rename {source} to {destination}")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory.

    In local mode, a temporary directory is created if none is configured. On a cluster the other nodes
    could not access that directory, so the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ConfigError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="docforge-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder, for a job with no configured target."""
    return f"{shared_folder(spark)}/docforge/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder under the shared folder and mark it for deletion on application exit."""
    folder = new_folder_path(spark, prefix)
    file_system, hadoop_path = ControlFileStore(spark).locate(folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table in the shared folder and read it back, so it survives executor loss.

    Unlike a checkpoint, the table gives the optimizer accurate size statistics and supports column pruning.
    It is deleted on application exit.
    """
    spark = df.sparkSession
    folder = new_folder_path(spark, "scratch")
    with session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        df.write.mode("errorifexists").parquet(folder)
    file_system, hadoop_path = ControlFileStore(spark).locate(folder)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the value of an aggregate ``metric`` observed during the write."""
    observation = Observation()
    return (
        materialize(df.observe(observation, metric.alias("value"))),
        observation.get["value"],
    )
