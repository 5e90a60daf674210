"""Distribute this package so Python workers can import it on executors where it isn't installed."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from rentmart.runtime.files import HadoopFileSystem
from rentmart.runtime.scratch import get_application_folder

_PACKAGE_DIR = Path(__file__).parent.parent

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package's modules to all current and future executors, once per application.

    Does nothing if the package was imported from an archive, as ``--py-files`` already ships it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        path = f"{get_application_folder(spark).path}/{_PACKAGE_DIR.name}-modules.zip"
        HadoopFileSystem(spark).create_bytes(path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)
