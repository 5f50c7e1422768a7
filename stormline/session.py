"""Session settings and the shared work folder.

Jobs that must cut lineage or keep state (stream checkpoints, staged tables,
report files) write under the folder the cluster names in
``spark.checkpoint.dir``.  A local folder is chosen only when that setting is
unset, which happens in tests and ad-hoc local runs.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "stormline", **conf: str) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


BATCH_ROWS = "spark.sql.parquet.columnarReaderBatchSize"


def row_by_row(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that reads one row of a Parquet file at a time.

    Spark decodes thousands of rows together.  Where a row holds years of
    values, that many don't fit in a task's memory.  Tables read by both
    sessions can be joined.
    """
    session = _like(spark)
    session.conf.set(BATCH_ROWS, 1)
    return session


def in_batches(spark: SparkSession) -> SparkSession:
    """The way back from :func:`row_by_row`, for tables of short rows: one at a time they take four times as long."""
    return _like(spark) if spark.conf.get(BATCH_ROWS) == "1" else spark


def _like(spark: SparkSession) -> SparkSession:
    """A new session with the settings of ``spark``, except how many rows it reads together."""
    session = spark.newSession()
    inherited = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if key != BATCH_ROWS and inherited.get(key) != value:
            session.conf.set(key, value)
    return session


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a fresh local folder when unset and everything runs in one process."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="stormline-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/stormline/{name}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs with grouped pandas functions run library code on executors.  When
    the package is not installed there, it is zipped on the driver and
    distributed with ``addPyFile`` (what ``--py-files`` does at submit time).
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId not in _SHIPPED:
            _ship(sc)
            _SHIPPED.add(sc.applicationId)


def _ship(sc) -> None:
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="stormline-pyfiles-"), "stormline.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)


def materialize(df):
    """Write an intermediate table to the reliable checkpoint folder and cut its lineage.

    Used where one intermediate (such as the daily table) feeds several
    branches of a job: it is computed once, and a lost executor re-reads it
    instead of recomputing it from the raw archive.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, on whatever file system it names."""
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within its file system; the target must not exist."""
    fs, jpath = _hadoop_fs(spark, source)
    if path_exists(spark, target) or not fs.rename(jpath, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"cannot move {source} to {target}")


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, sorted; empty when the folder does not exist."""
    fs, jpath = _hadoop_fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath)) if fs.exists(jpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    fs, jpath = _hadoop_fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file; fails when it exists."""
    fs, jpath = _hadoop_fs(spark, path)
    stream = fs.create(jpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: list[str], *settings) -> str:
    """A digest of the files under ``paths`` (name, size, modification time) and ``settings``.

    Identical inputs give the same digest, so an expensive result stored
    under it can be reused until a file is added, replaced or removed.
    """
    import hashlib

    digest = hashlib.sha256(repr(settings).encode())
    for path in paths:
        fs, jpath = _hadoop_fs(spark, path)
        files = fs.listFiles(jpath, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
        for entry in sorted(entries):
            digest.update(repr(entry).encode())
    return digest.hexdigest()[:32]


_STORE_LOCKS: dict[str, threading.Lock] = {}


def stored_once(spark: SparkSession, name: str, inputs: list[str], build, schema=None, *settings):
    """Compute ``build()`` once per application and input state, then read the stored table.

    Several jobs of one session often start from the same derived table
    (the distinct readings, the per-station model fits).  The first caller
    writes it under the checkpoint folder, keyed by the application, a
    fingerprint of the input files and ``settings``; later callers read it.
    A stored table is written in full before its ``_SUCCESS`` marker
    appears, so a failed write is recomputed, never half-read.
    """
    key = fingerprint(spark, inputs, name, spark.sparkContext.applicationId, *settings)
    store = f"{checkpoint_root(spark)}/stormline/{name}/{key}"
    with _STORE_LOCKS.setdefault(store, threading.Lock()):
        if not path_exists(spark, f"{store}/_SUCCESS"):
            build().write.mode("overwrite").parquet(store)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(store)
