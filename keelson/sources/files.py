"""File-system helpers over the Hadoop API of the running session.

Listing, sizing and moving files works on any file system Spark can read
(local, HDFS, object stores).  Only file names, sizes and header lines come back
to the Python process.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str
    name: str
    size: int
    is_dir: bool


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[FileInfo]:
    """Entries directly inside ``path`` (not recursive), sorted by name in binary order."""
    fs, p = _fs(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        raise FileNotFoundError(path)
    out = [FileInfo(str(s.getPath().toString()), str(s.getPath().getName()), int(s.getLen()), bool(s.isDirectory()))
           for s in fs.listStatus(p)]
    return sorted(out, key=lambda f: f.name.encode("utf-8"))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """``path`` itself, or the data files of a folder written by Spark, in name order."""
    fs, p = _fs(spark, path)
    if not fs.getFileStatus(p).isDirectory():
        return [path]
    return [e.path for e in list_dir(spark, path) if not e.is_dir and not e.name.startswith(("_", "."))]


def file_size(spark: SparkSession, path: str) -> int:
    """Size in bytes of a file, or of all data files of a folder."""
    total = 0
    for f in data_files(spark, path):
        fs, p = _fs(spark, f)
        total += int(fs.getFileStatus(p).getLen())
    return total


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a path this process created itself in the same run (staging output)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file (header), read from the start of the file only."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"), 65536)
        line = reader.readLine()
        return None if line is None else str(line)
    finally:
        stream.close()


def without_checksum_files(spark: SparkSession, path: str) -> None:
    """Write no ``.crc`` files beside those in ``path``, as local file systems do by default."""
    _fs(spark, path)[0].setWriteChecksum(False)


def move_over(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, replacing the target in the same step if it exists."""
    hadoop, (_, src), (_, dst) = spark.sparkContext._jvm.org.apache.hadoop.fs, _fs(spark, source), _fs(spark, target)
    kind = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(kind, 1)
    options[0] = kind.OVERWRITE
    context = hadoop.FileContext.getFileContext(src.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(context.makeQualified(src), context.makeQualified(dst), options)


def _joiner(spark: SparkSession, path: str):
    """The file system of ``path`` that joins files: below the one adding checksums, which cannot."""
    fs, _ = _fs(spark, path)
    local = is_instance_of(spark.sparkContext._gateway, fs, spark.sparkContext._jvm.org.apache.hadoop.fs.FilterFileSystem)
    return (fs.getRawFileSystem() if local else fs), local


def can_join(spark: SparkSession, path: str) -> bool:
    """Whether the store of ``path`` can join files itself; most object stores cannot."""
    return bool(_joiner(spark, path)[0].hasPathCapability(_fs(spark, path)[1], "fs.capability.paths.concat"))


def joined(spark: SparkSession, parts: list[str]) -> str:
    """Join files in order and return the path of the result; the parts may be gone afterwards.

    The file system itself does it (see ``can_join``): HDFS links the blocks of
    the later files to the first one, a local disk copies all to a new file.
    """
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    parts = [part for part in parts if file_size(spark, part)]
    (fs, local), target = _joiner(spark, parts[0]), _fs(spark, parts[0])[1]
    if local:
        target = target.suffix(".joined")
    else:
        parts = parts[1:]
    if parts:
        sources = gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts))
        for i, part in enumerate(parts):
            sources[i] = jvm.org.apache.hadoop.fs.Path(part)
        fs.concat(target, sources)
    return str(target.toString())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    fs.setWriteChecksum(False)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)
