"""Distribute this library's code to the executors."""

import io
import zipfile
from functools import cache
from importlib import resources

from pyspark import SparkContext
from pyspark.sql import SparkSession

from seriesflow.sources.files import get_fs_and_path
from seriesflow.sources.scratch import new_scratch_path


@cache
def ship_library(context: SparkContext) -> None:
    """Zip this library and add it to the context so executors can import it without installing it."""
    spark = SparkSession.active()
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        pending = [("seriesflow", resources.files("seriesflow"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith((".py", ".sql")):
                archive.writestr(name, entry.read_bytes())
    path = f"{new_scratch_path(spark, 'library')}.zip"
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    context.addPyFile(path)
