"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import posixpath
import re
from contextlib import closing

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return posixpath.join(folder, *names)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return a file's modification time in milliseconds, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def get_write_completion_time(spark: SparkSession, folder: str) -> int | None:
    """Return the time a Spark write to ``folder`` completed, or None if none has."""
    return get_modification_time(spark, join(folder, "_SUCCESS"))


def contains_only(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether ``folder`` is missing or all its entries match the glob ``pattern``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return True
    glob_filter = _get_jvm_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return len(fs.listStatus(hadoop_path)) == len(
        fs.listStatus(hadoop_path, glob_filter)
    )


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [
        posixpath.basename(path)
        for path in _extract_paths(spark, fs.listStatus(hadoop_path))
    ]


def data_files(spark: SparkSession, path: str) -> list[str]:
    """List the full path of a file or of each non-hidden folder entry; empty if missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    paths = (
        _extract_paths(spark, fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )
    return [
        path for path in paths if not posixpath.basename(path).startswith(("_", "."))
    ]


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted full paths under ``folder`` that match a pattern containing a wildcard."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, join(escape_glob(folder), pattern)
    )
    return _extract_paths(spark, fs.globStatus(hadoop_path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat paths as patterns."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def write_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, new_path)[1]):
        raise OSError(f"Cannot rename {path} to {new_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def read_first_bytes(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read up to ``n_bytes`` from the start of a file, decompressing based on its extension."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    codec_factory = _get_jvm_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(spark._jsc.hadoopConfiguration()).getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(n_bytes))


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder early, only if this application created it with ``make_temporary_folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    """Return the sorted paths, joining them in the JVM to avoid several Py4J calls per entry."""
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    path_seq = _get_jvm_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    return sorted(filter(None, path_seq.mkString("\0").split("\0")))


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
