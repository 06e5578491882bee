"""Build a Spark session with defaults tuned for these jobs. Results do not depend on these defaults."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Tree fitting shuffles large arrays of doubles.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Checkpoints of folds and binned rows are no longer needed once their fits finish.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries keep per-card state, which grows too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    # Recording a Python call site for each expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "cardscope", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_CONFIG, **(settings or {})})
        .getOrCreate()
    )
