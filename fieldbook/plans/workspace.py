"""The shared folder jobs write to, and small commit markers in it.

Jobs that cut lineage, save models or keep state write under the folder the
session names in ``spark.checkpoint.dir`` (or the context's checkpoint
folder), which on a cluster must be shared storage such as HDFS or an object
store.  Only a local-mode session without one gets a fresh local folder.
Every run takes a new, uniquely named sub-folder, so nothing is ever deleted
or overwritten.

Markers are tiny files written through the Hadoop FileSystem API; a marker
is created only after the data it points to is completely written, which is
what makes resumable jobs safe against stops in the middle of a write.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for this session, setting the context's checkpoint folder if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (HDFS, object store) "
                "so jobs can cut lineage and keep state")
        configured = tempfile.mkdtemp(prefix="fieldbook-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/fieldbook/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether the marker ``path`` is there; an empty one was never finished."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and fs.getFileStatus(p).getLen() > 0


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the finished markers in ``folder`` (none when it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.getLen() > 0)


def write_marker(spark: SparkSession, path: str, text: str) -> bool:
    """Create the marker file ``path`` holding ``text``; False when it already exists.

    The text is written under another name first, so a stop leaves no marker.
    An empty marker, which a stop can leave on other ways, is filled in place.
    """
    if exists(spark, path):
        return False
    fs, p = _fs(spark, path)
    unfinished = fs.exists(p)
    target = p if unfinished else _fs(spark, f"{p.getParent().toString()}-pending/{uuid.uuid4().hex}")[1]
    out = fs.create(target, unfinished)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True if unfinished else bool(fs.rename(target, p) or _rename_into_new_folder(fs, target, p))


def _rename_into_new_folder(fs, source, target) -> bool:
    """Rename once more after making the target's folder, which some stores need."""
    return bool(fs.mkdirs(target.getParent())) and not fs.exists(target) and bool(fs.rename(source, target))


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def input_signature(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path`` (names, sizes, modification times).

    Equal signatures mean the same input files; any added, removed or
    rewritten file changes it.  Only file metadata is read.
    """
    fs, p = _fs(spark, path)
    entries = []
    files = fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        entries.append(f"{status.getPath().toString()}\t{status.getLen()}\t"
                       f"{status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(entries)).encode("utf-8")).hexdigest()[:32]
