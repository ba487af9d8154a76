"""Distribute the library to executors so it does not need to be installed on them."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tillstream.storage import Folder, new_run_dir

_PACKAGE_DIR = Path(__file__).parent
_BUNDLE_NAME = "tillstream-sources.zip"


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors. Repeat calls in an application are no-ops.

    Skipped when running from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        path.endswith(_BUNDLE_NAME) for path in sc.listFiles
    ):
        return
    bundle = io.BytesIO()
    with zipfile.ZipFile(bundle, "w", strict_timestamps=False) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    folder = Folder(spark, new_run_dir(spark))
    folder.write_bytes(_BUNDLE_NAME, bundle.getvalue())
    sc.addPyFile(folder.child(_BUNDLE_NAME))
