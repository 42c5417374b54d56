"""Session-level helpers: shared scratch folders and partition sizing.

Iterative ranking cuts its lineage every round and the file-based jobs write
intermediate tables.  Both need a folder that every executor can reach, which
is the folder the cluster names in ``spark.checkpoint.dir``.  The setting is
read from the session; only a local session without one gets a fresh folder
under the system temporary directory.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession

# A partition of a cached edge table holds at most this many rows ...
ROWS_PER_PARTITION = 2_000_000
# ... and no fewer than this while the session default allows, because tiny
# partitions cost more in task overhead than they gain in parallelism.
MIN_ROWS_PER_PARTITION = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure the context uses it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="linkscore-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint root.

    Each call returns a distinct path, so concurrent or repeated runs never
    overwrite each other's tables.
    """
    root = checkpoint_root(spark)
    return f"{root}/linkscore-{label}-{uuid.uuid4().hex}"


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Partition count for a table of ``rows`` rows.

    Enough partitions that none exceeds ``ROWS_PER_PARTITION`` rows; below
    that, up to the session's shuffle partitions while each keeps at least
    ``MIN_ROWS_PER_PARTITION`` rows; never fewer than two.
    """
    needed = math.ceil(rows / ROWS_PER_PARTITION)
    useful = min(default_partitions(spark), math.ceil(rows / MIN_ROWS_PER_PARTITION))
    # One partition would be planned as a single-partition layout, which joins
    # re-shuffle instead of reusing; two keep a hash layout they can reuse.
    return max(needed, useful, 2)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, checked through the Hadoop file system so that
    any scheme the cluster supports works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small marker file through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


__all__ = [
    "checkpoint_root",
    "scratch_path",
    "default_partitions",
    "partitions_for",
    "path_exists",
    "write_marker",
    "list_names",
    "remove_own",
]
