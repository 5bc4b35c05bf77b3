"""Make the library importable in the executors' Python workers."""

import io
import zipfile
from functools import cache
from importlib import resources

from pyspark import SparkContext
from pyspark.sql import SparkSession

from moodgrid.session import get_shared_root
from moodgrid.sources.files import TemporaryFolder


def distribute_library() -> None:
    """Send the library's source to the executors, once per application, so that it need not be installed there."""
    _add_source_archive(SparkSession.active().sparkContext)


@cache
def _add_source_archive(context: SparkContext) -> None:
    spark = SparkSession.active()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("moodgrid", resources.files("moodgrid"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    temp_dir = TemporaryFolder(spark, get_shared_root(spark))
    temp_dir.publish("moodgrid-source.zip", buffer.getvalue())
    context.addPyFile(f"{temp_dir.qualified_path}/moodgrid-source.zip")
