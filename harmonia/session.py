"""Session settings and the shared work folder.

Jobs never create their own session; callers pass one in.  ``local_session``
is a convenience for tests, benchmarks and notebooks.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every session running these jobs should carry: adaptive execution
# (coalesces small shuffles, splits skewed partitions, switches joins to
# broadcast once the real size is known), and a size-checked broadcast
# threshold so dictionary joins stay map-side while large tables shuffle.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "harmonia") -> SparkSession:
    """A local session with the recommended settings (tests and benchmarks)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


_LOCAL_FALLBACK: dict[str, str] = {}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared work folder: ``spark.checkpoint.dir``, chosen locally only if unset.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used
    as is (its configured value is stable across restarts, which resumable
    jobs rely on).  A local scratch folder is created only when the setting
    is absent, as in tests and single-machine runs, and reused for the rest
    of the process.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_FALLBACK:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            current = tempfile.mkdtemp(prefix="harmonia-ckpt-")
            spark.sparkContext.setCheckpointDir(current)
        _LOCAL_FALLBACK[app] = current
    return _LOCAL_FALLBACK[app]


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def marker_exists(spark: SparkSession, path: str) -> bool:
    """Whether a marker written by ``write_marker`` exists (works on any file system Spark reads)."""
    try:
        spark.read.text(path).limit(1).collect()
        return True
    except Exception as err:  # a missing path surfaces as an analysis error
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise


def write_marker(spark: SparkSession, path: str, value: str) -> None:
    """Write a one-line marker dataset (committed atomically by Spark's file commit protocol)."""
    spark.createDataFrame([(value,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not marker_exists(spark, path):
        return None
    rows = spark.read.text(path).collect()
    return rows[0][0] if rows else None


def code_fingerprint() -> str:
    """A short hash of this library's source, so resumable outputs of older code are never reused."""
    package = os.path.dirname(os.path.abspath(__file__))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(package)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as f:
                    digest.update(name.encode())
                    digest.update(f.read())
    return digest.hexdigest()[:12]


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A checksum over the path, size and modification time of every file under ``path``; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    mark = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return "|".join(map(str, files.agg(F.count("*"), mark).first()))


def resumable_dir(spark: SparkSession, name: str, inputs: str, *keys: str) -> str:
    """A stable folder under the shared work folder for a resumable job.

    The same job over the same files under ``inputs`` and the same library
    code finds the same folder again after a stop; a new delivery or a code
    change gets a fresh one.
    """
    key = hashlib.sha1("|".join([*keys, input_fingerprint(spark, inputs), code_fingerprint()]).encode()).hexdigest()[:16]
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{key}"

