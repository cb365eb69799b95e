"""Distribute the package to the Python workers on the executors."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from tallyhouse.runtime.files import write_bytes_atomically
from tallyhouse.runtime.scratch import scratch_folder

_PACKAGE_DIR = Path(__file__).parent.parent
_ARCHIVE_NAME = "tallyhouse-modules.zip"
_DISTRIBUTION_LOCK = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so they don't need it installed.

    Skipped if the package was loaded from an archive, as ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        archive_path = f"{scratch_folder(spark, 'modules')}/{_ARCHIVE_NAME}"
        write_bytes_atomically(spark, archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)
