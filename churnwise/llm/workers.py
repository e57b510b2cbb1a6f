"""Makes this package importable in Spark's Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import churnwise

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package's source files to all workers, once per application.

    Operators whose work runs in Python call this, so that executors need no installation.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = Path(churnwise.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="churnwise-"), "churnwise_package.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(root.rglob("*.py")):
            out.write(file, file.relative_to(root.parent))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
