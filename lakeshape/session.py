"""Session defaults and the shared folder that jobs write tables and checkpoints to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. ANSI mode stays as the session has it: every
# lenient conversion in the library goes through try_* functions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast only what is known to stay below 32 MB; bigger sides fall back to a
    # shuffled join. AQE holds the real sizes to the same limit at run time.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options the jobs assume, leaving any value already chosen alone
    except the session time zone, which every timestamp rule depends on."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.sql.session.timeZone" or spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables, quarantine output and streaming checkpoints go below it, so that a lost
    executor or a restarted driver finds them again.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        # One process on one machine, as in tests: its own folder is shared by all there is.
        path = tempfile.mkdtemp(prefix="lakeshape-")
        spark.sparkContext.setCheckpointDir(f"{path}/rdd-checkpoints")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/lakeshape/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has no
    checkpoint directory yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


def materialize(df, folder: str):
    """Write ``df`` as Parquet to ``folder`` (a fresh folder in the shared storage)
    and read it back: the lineage of iterative jobs stays one scan long, and a
    lost executor re-reads files instead of recomputing earlier rounds."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)
