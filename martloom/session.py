"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for.  They are applied by the caller when it
# builds its session; the library never overrides a running session's choice.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A partition counts as skewed at 5x the median and 256 MB; AQE splits it.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * 1024 * 1024),
    # Target post-shuffle partition size and scan split size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Whole files travel to the CSV/ZIP tokenizer as Arrow rows; cap a batch
    # by bytes so a task never holds many large files at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
}


def work_root(spark: SparkSession) -> str:
    """Return the shared folder that holds checkpoints and written tables.

    It is the checkpoint folder the cluster names in ``spark.checkpoint.dir``
    (Spark adds a per-application subfolder).  A session without one is a
    configuration error: lineage cuts and published tables must live on storage
    every executor can reach, never on one machine's local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a shared folder "
                    "(HDFS, S3, ABFS, ...) before running martloom jobs"
                )
            # A single-machine session: its own disk is the shared storage.
            configured = tempfile.mkdtemp(prefix="martloom-")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


# Bumped whenever the layout of a stateful job's folder changes, so a job
# never resumes from state written in an older layout.
STATE_LAYOUT = "6"

# Session setting naming a separate set of job state (for example one per
# environment); jobs under different scopes never see each other's progress.
STATE_SCOPE_CONF = "spark.martloom.stateScope"


def state_dir(spark: SparkSession, name: str, *keys: str) -> str:
    """A folder that outlives the application, for jobs that must resume
    after a restart (staging ledgers, stream checkpoints).

    It sits under the configured ``spark.checkpoint.dir`` itself (not the
    per-application subfolder Spark adds) and is named after the job and its
    input, so the same job on the same input finds its own progress again.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or work_root(spark)
    scope = spark.conf.get(STATE_SCOPE_CONF, "default")
    digest = hashlib.sha1("\x00".join(keys).encode("utf-8")).hexdigest()[:16]
    return f"{base.rstrip('/')}/martloom-state/layout-{STATE_LAYOUT}/{scope}/{name}-{digest}"


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/martloom/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it
    back: a lineage cut that survives lost executors (the data is on shared
    storage) and, unlike ``checkpoint()``, computes its input only once."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def suggested_shuffle_partitions(input_bytes: int, total_cores: int, target_bytes: int = 256 * 1024 * 1024) -> int:
    """A ``spark.sql.shuffle.partitions`` for a job reading ``input_bytes``:
    enough partitions that each holds about ``target_bytes`` of shuffled data
    (AQE coalesces any that come out small), and at least two per core.
    For example, 100 TB on 1,000 executors of 8 cores gives about 400,000."""
    by_size = -(-int(input_bytes) // int(target_bytes))
    return max(2 * int(total_cores), by_size, 1)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
