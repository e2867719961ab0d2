"""Distribute this library to the executors so that their Python workers can import it."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from footfall.sources.folders import staging_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = "footfall-sources.zip"
_SHIP_LOCK = threading.Lock()
_shipped_apps: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's sources to the executors once per application, unless it was imported from an archive."""
    with _SHIP_LOCK:
        if spark.sparkContext in _shipped_apps or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        folder = staging_folder(spark)
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        folder.create_file(_ARCHIVE_NAME, zip_buffer.getvalue())
        folder.remove_at_exit()
        spark.sparkContext.addPyFile((folder / _ARCHIVE_NAME).uri())
        _shipped_apps.add(spark.sparkContext)
