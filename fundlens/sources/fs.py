"""Small file-system helpers over Hadoop's FileSystem API.

Used only for what DataFrame writers cannot express: checking that a
folder exists, listing committed versions and publishing a staged folder
with one rename.
"""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath)
                  if st.isDirectory())


def empty_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Path and modification time (ms) of every empty file below ``folder``.

    Spark's readers skip them, so only a listing shows that they landed.
    """
    fs, hpath = _fs_and_path(spark, folder)
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        if not status.getLen() and not status.getPath().getName().startswith(("_", ".")):
            found.append((status.getPath().toUri().toString(), status.getModificationTime()))
    return found


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; a folder rename is a single step."""
    fs, src_path = _fs_and_path(spark, src)
    _, dst_path = _fs_and_path(spark, dst)
    parent = dst_path.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src_path, dst_path):
        raise OSError(f"could not rename {src} to {dst}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile())


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create a whole file in one step; False if there is one of that name.

    The text is first written to a draft beside it, which is then linked (local
    disks) or renamed (elsewhere) to the final name.
    """
    fs, target = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    try:
        if fs.getUri().getScheme() == "file":
            os.link(draft.toUri().getPath(), target.toUri().getPath())
        else:
            context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
                fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
            refuse_to_replace = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
            context.rename(fs.makeQualified(draft), fs.makeQualified(target), refuse_to_replace)
    except FileExistsError:
        return False
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in str(error.java_exception):
            return False
        raise
    finally:
        fs.delete(draft, False)
    return True
