"""File utilities built on the Hadoop FileSystem API, so they work with any location Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its scheme."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def list_data_files(
    spark: SparkSession, locations: Iterable[str]
) -> dict[str, list[int]]:
    """Return the size and modification time of each file Spark would read at these locations, keyed by path."""
    file_stats = {}
    pending = [_resolve(spark, location) for location in locations]
    while pending:
        fs, path = pending.pop()
        for status in fs.listStatus(path):
            if not (child := status.getPath()).getName().startswith(("_", ".")):
                if status.isDirectory():
                    pending.append((fs, child))
                else:
                    file_stats[child.toString()] = [
                        status.getLen(),
                        status.getModificationTime(),
                    ]
    return file_stats


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)


def make_unique_folder(
    spark: SparkSession, parent: str, label: str, temporary: bool = False
) -> str:
    """Create a uniquely named folder. If ``temporary`` is set, it is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)
    if temporary:
        fs.deleteOnExit(path)
    return folder


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named folder and delete it when the context exits."""
    folder = make_unique_folder(spark, parent, label)
    try:
        yield folder
    finally:
        fs, path = _resolve(spark, folder)
        fs.delete(path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raises ``FileExistsError`` if the target already exists."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Write to a temporary file, then rename it into place. Raises ``FileExistsError`` if ``location`` exists."""
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    fs, path = _resolve(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_location, location)
