"""Distribute the library to executors that do not have it installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from docforge.storage import ControlFileStore, new_folder_path

ARCHIVE = "docforge-tasks.zip"

_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library source once per application. The archive stays in shared storage for executors added later."""
    with _shipping_lock:
        if not any(path.endswith(ARCHIVE) for path in spark.sparkContext.listFiles):
            path = f"{new_folder_path(spark, 'code')}/{ARCHIVE}"
            ControlFileStore(spark).create(path, _zipped_source())
            spark.sparkContext.addPyFile(path)


def _zipped_source() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in (*package_dir.rglob("*.py"), *package_dir.rglob("*.json")):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    return buffer.getvalue()
