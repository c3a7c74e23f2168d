"""Binary files that Spark tasks write to and read from shared storage."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from methyloom.llm.tables import written


def create(folder: str, suffix: str):
    """A new file with a unique name: its address and an open stream.  A task
    that runs again writes new files; those of the lost attempt are in no list."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(address: str):
    system, path = fs.FileSystem.from_uri(address)
    return system.open_input_file(path)


def listed(files: DataFrame, name: str) -> DataFrame:
    """Write the files behind a lazy list now, and return the list with
    one partition per file, for the tasks that read them."""
    files = written(files, name)
    return files.repartition(max(1, files.count()))
