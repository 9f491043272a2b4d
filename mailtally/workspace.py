"""Storage locations for checkpoints and intermediate tables."""

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines share, as the cluster names it in ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may do without the setting and use a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mailtally-"))
    return sc.getCheckpointDir()


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Use the shared directory for checkpoints, even if it was configured after Spark started."""
    shared_dir = shared_folder(spark)
    current_dir = spark.sparkContext.getCheckpointDir()
    if (
        current_dir is None
        or f"{urlparse(shared_dir).path.rstrip('/')}/" not in f"{current_dir}/"
    ):
        spark.sparkContext.setCheckpointDir(shared_dir)


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/mailtally/{prefix}-{uuid.uuid4().hex}"
