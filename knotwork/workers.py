"""Make this package importable by Python workers."""

from __future__ import annotations

from io import BytesIO
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from knotwork.files import HadoopFiles
from knotwork.scratch import get_checkpoint_dir

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so it does not need to be installed on them."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parent
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    archive_path = f"{get_checkpoint_dir(spark)}/{package_dir.name}-{uuid4().hex}.zip"
    HadoopFiles(spark).write_bytes(archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
    _shipped_contexts.add(spark.sparkContext)
