"""Distribute this library to executors so that their Python workers can import it."""

import io
import zipfile
from importlib import resources
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillflow.storage.folder import Folder
from tillflow.storage.scratch import get_checkpoint_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's modules to the executors, once per application."""
    with _lock:
        if spark.sparkContext in _shipped_contexts:
            return
        checkpoint_folder = get_checkpoint_folder(spark)
        name = checkpoint_folder.fresh_name("library-")
        folder = Folder(spark, checkpoint_folder.make(name))
        checkpoint_folder.discard_at_exit(name)
        folder.write_bytes(f"{name}.zip", _zip_modules())
        spark.sparkContext.addPyFile(folder.uri_of(f"{name}.zip"))
        _shipped_contexts.add(spark.sparkContext)


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        stack = [(__package__, resources.files(__package__))]
        while stack:
            name, entry = stack.pop()
            if entry.is_dir():
                stack += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
