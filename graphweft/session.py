"""SparkSession defaults for the CLI and tests.

The operators work in any session and do not depend on these settings.
"""

import atexit
import shutil
import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs build many plans, so enlarge the codegen cache and reduce explain and debugging overhead.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "graphweft", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; the master and resource settings come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_CONFIG | dict(settings or {}))
        .getOrCreate()
    )


def local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    local_config = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # With a single user, a class loader per session only slows down code generation.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return get_session(settings=local_config | dict(settings or {}))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be shared by all executors.

    In local mode, if none is configured, create a temporary directory that is removed when the process exits.
    """
    sc = spark.sparkContext
    if not (spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()):
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="graphweft-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return (spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()).rstrip(
        "/"
    )
