"""Where stored tables, checkpoints and stream state live.

All durable output goes under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session with no such setting gets a
fresh temporary folder of its own, so that tests and single-machine runs
work; a cluster session without the setting is an error rather than a
silent write to one machine's disk.

Stored tables are *versioned directories*: every write goes to a new
``v=<n>`` sub-folder and becomes visible only when Spark's committer has
written its ``_SUCCESS`` marker.  Readers always pick the highest committed
version, so a stopped write leaves the previous version readable and a rerun
simply commits the next version.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v="


def _conf_get(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only for local sessions."""
    root = _conf_get(spark, "spark.checkpoint.dir")
    sc = spark.sparkContext
    if root is None:
        root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if root is None:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="tidemark-")
    if not (sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None):
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved in the shared checkpoint folder, lineage cut.

    Makes sure the session has a checkpoint folder first (see
    ``checkpoint_root``).  Reliable checkpoints survive the loss of an
    executor, unlike local ones.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder unique to this run, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


# --- Hadoop file system access (works for file:, hdfs:, s3a: ... paths) ---

def _fs_and_path(spark: SparkSession, path: str):
    # Named in full, as looking a class up package by package takes tens of milliseconds.
    jpath = JavaClass("org.apache.hadoop.fs.Path", spark.sparkContext._gateway._gateway_client)(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder, the cheapest mark that a step is done."""
    fs, jpath = _fs_and_path(spark, path)
    fs.mkdirs(jpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file (markers only; never table data)."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small UTF-8 text file, or None when missing."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


# --- versioned tables ---

class VersionedTable:
    """A Parquet table stored as committed versions under one folder.

    ``write`` never touches an existing version: it commits ``v=<n+1>``.
    ``read`` returns the newest committed version.  Optional per-version
    tags (for example the days replayed) are small marker files written
    before the data; a tag counts only once its version has committed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        """Numbers of the committed versions, oldest first."""
        found = []
        for name in list_subdirs(self.spark, self.root):
            if name.startswith(_VERSION_PREFIX):
                try:
                    number = int(name[len(_VERSION_PREFIX):])
                except ValueError:
                    continue
                if path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                    found.append(number)
        return sorted(found)

    def current_version(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def version_path(self, version: int) -> str:
        return f"{self.root}/{_VERSION_PREFIX}{version:06d}"

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        version = self.current_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.version_path(version))

    def write(self, df: DataFrame, tag: str | None = None, partition_by: list[str] | None = None) -> int:
        """Commit ``df`` as the next version and return its number."""
        version = (self.current_version() or 0) + 1
        # A half-written folder of an earlier stopped run has no _SUCCESS; skip past it.
        while path_exists(self.spark, self.version_path(version)):
            version += 1
        if tag is not None:
            # The tag is written first; it only counts once the version commits.
            write_text(self.spark, self._tag_path(version), tag)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(version))
        return version

    def _tag_path(self, version: int) -> str:
        return f"{self.root}/_tags/{_VERSION_PREFIX}{version:06d}"

    def tag(self, version: int | None = None) -> str | None:
        version = self.current_version() if version is None else version
        if version is None:
            return None
        return read_text(self.spark, self._tag_path(version))
