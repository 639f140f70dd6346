"""Sending this package to the executors, whose tasks import it."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

_sent: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package once per application, as `--py-files` would."""
    context, package = spark.sparkContext, Path(__file__).resolve().parent
    if context.applicationId not in _sent:
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _sent.add(context.applicationId)
