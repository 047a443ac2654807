"""Where jobs keep intermediate and output data.

Jobs never write next to their inputs. Materialised intermediates and fresh output folders live
under the session's ``spark.checkpoint.dir``, the shared folder a cluster names for exactly this
purpose. Only when the session names none (a laptop or a test run) does the library pick a
private local folder for the life of the process; on a cluster it raises, since other machines
would not see that folder.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="starmart-checkpoints-")
        log.warning("%s is unset; using the local folder %s", CHECKPOINT_CONF, configured)
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A folder path that no earlier run has used, under the shared work root."""
    return f"{work_root(spark)}/starmart/{name}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it as Parquet in a new work folder and return the stored rows.

    Used where later steps must see exactly the same rows twice (for example surrogate keys
    numbered from partition sizes), so that a lost executor cannot make two evaluations
    disagree. Later steps read only the columns they need, and Spark knows the stored size when
    it chooses how to join. Zstandard halves the space of hexadecimal ids, which Snappy leaves as they are.
    """
    path = new_location(df.sparkSession, "kept")
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
