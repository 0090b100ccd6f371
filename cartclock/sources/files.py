"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import codecs
import re
import uuid
from collections.abc import Iterator, Sequence

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _glob_statuses(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    fs, hadoop_path = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Yield the paths under ``folder`` that match a glob pattern, in descending order.

    Each path requires JVM calls, so a caller that needs only the names that sort last can stop early.
    """
    for status in reversed(_glob_statuses(spark, folder, pattern)):
        yield status.getPath().toString()


def names(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Yield the names of the non-empty files directly in an existing folder that match a glob pattern."""
    _resolve_existing_folder(spark, folder)
    for status in _glob_statuses(spark, folder, pattern):
        if status.isFile() and status.getLen():
            yield status.getPath().getName()


def walk(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the relative paths of all non-empty files under an existing folder."""
    fs, hadoop_path = _resolve_existing_folder(spark, folder)
    root = fs.makeQualified(hadoop_path).toString().rstrip("/")
    statuses = fs.listFiles(hadoop_path, True)
    while statuses.hasNext():
        if (status := statuses.next()).getLen():
            yield status.getPath().toString().removeprefix(f"{root}/")


def _resolve_existing_folder(
    spark: SparkSession, folder: str
) -> tuple[JavaObject, JavaObject]:
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{folder} does not exist")
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def resolve(spark: SparkSession, path: str) -> tuple[str, str]:
    """Resolve an existing path through any mount points, and return its file system URI and the path within it."""
    fs, hadoop_path = _resolve_path(spark, path)
    uri = fs.resolvePath(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getRawAuthority() or ''}/", uri.getPath()


def get_basename(spark: SparkSession, path: str) -> str:
    """Return the last component of the fully qualified path, so that '.' gives the folder's name."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).getName()


def get_encoded_location(spark: SparkSession, path: str) -> str:
    """Return the URI authority and absolute path, percent-encoded as in ``_metadata.file_path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return (uri.getRawAuthority() or "") + uri.getRawPath().rstrip("/")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. Fails if the file exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> bytes:
    """Read a file up to its first line feed. Like Spark, decompress it and strip any byte order mark."""
    fs, hadoop_path = _resolve_path(spark, path)
    codec = _get_hadoop_class(spark, "io.compress.CompressionCodecFactory")(
        fs.getConf()
    ).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    line = _get_hadoop_class(spark, "io.Text")()
    try:
        stream = codec.createInputStream(stream) if codec else stream
        _get_hadoop_class(spark, "util.LineReader")(stream, b"\n").readLine(line)
    finally:
        stream.close()
    return bytes(line.copyBytes()).removeprefix(codecs.BOM_UTF8)


def copy_if_absent(spark: SparkSession, source: str, target: str, via: str) -> None:
    """Copy a file unless ``target`` exists. The copy is staged at ``via``, so the target appears atomically."""
    fs, target_path = _resolve_path(spark, target)
    if not fs.exists(target_path):
        _get_hadoop_class(spark, "fs.FileUtil").copy(
            *_resolve_path(spark, source),
            *_resolve_path(spark, via),
            False,
            fs.getConf(),
        )
        move(spark, via, target)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system. Fails if ``target`` exists."""
    fs, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
