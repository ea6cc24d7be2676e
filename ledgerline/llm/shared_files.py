"""Binary files in the folder that the driver and all executors share.

A task names its files anew on each attempt and reports them in its rows. Only
reported files are read, so what a lost or repeated task leaves behind is ignored.
"""

from __future__ import annotations

import re
import uuid

import pyarrow.fs
from pyspark.sql import SparkSession

from ledgerline.session import work_root


def new_folder(spark: SparkSession, name: str) -> str:
    """The URI of a folder of its own for one run, below ``spark.checkpoint.dir``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def open_store(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a URI and the path on it; a path without a scheme is local."""
    local = re.fullmatch(r"(?:file:)?/+([^/].*)", uri)
    if local:
        return pyarrow.fs.LocalFileSystem(), f"/{local[1]}"
    return pyarrow.fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> tuple[pyarrow.fs.FileSystem, str, str]:
    """File system, path and URI of a file that no other attempt writes."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = open_store(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store, path, uri
