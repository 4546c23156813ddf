"""Direct binary file I/O from Spark tasks, on a shared mount or any file system that Arrow supports."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from shelfscout.sources import files
from shelfscout.workspace import generate_unique_id, resolve_output_dir


def resolve_empty_folder(spark: SparkSession, chosen: str | None) -> str:
    """The full address of a folder that holds nothing yet; by default one under ``spark.checkpoint.dir``."""
    folder = files.qualify_path(spark, resolve_output_dir(spark, chosen))
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    return folder


@contextmanager
def published(address: str) -> Iterator[pa.NativeFile]:
    """Open an output stream whose file is committed atomically. Every task attempt must write the same bytes."""
    file_system, path = _locate(address)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/_draft-{generate_unique_id()}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _locate(address)
    return file_system.open_input_file(path)


def write_arrays(address: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write 1-D arrays as a single row of an uncompressed Arrow IPC file."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(arr)], arr)
            for name, arr in arrays.items()
        }
    )
    with published(address) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write(batch)


def map_arrays(address: str) -> dict[str, np.ndarray]:
    """Memory-map the arrays written by ``write_arrays``. Remote files cannot be mapped and are read into memory."""
    file_system, path = _locate(address)
    opener = (
        pa.memory_map
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file
    )
    with opener(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def is_mounted(address: str) -> bool:
    """Return whether ``address`` is a ``file:`` URI, which tasks can memory-map without copying."""
    return address.startswith("file:")


def _locate(address: str) -> tuple[fs.FileSystem, str]:
    if is_mounted(address):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", address)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", address))
