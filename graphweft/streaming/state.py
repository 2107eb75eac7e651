"""RocksDB state store configuration for streams that must retain keys indefinitely."""

from pyspark.sql import DataFrame, SparkSession

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    # Checkpoint only each micro-batch's changes; state is restored from the checkpoint if an executor is lost.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition's store preallocates megabytes of disk, regardless of its size.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


def with_rocksdb_state_store(stream_df: DataFrame) -> DataFrame:
    """Rebind a stream to a cloned session that uses the RocksDB state store; user settings take precedence.

    The shared session is not modified, so streams started by other threads are unaffected.
    """
    shared_session = stream_df.sparkSession
    cloned_session = SparkSession(
        shared_session.sparkContext, shared_session._jsparkSession.cloneSession()
    )
    for key, value in _ROCKSDB_CONF.items():
        cloned_session.conf.set(key, shared_session.conf.get(key, value))
    dataset_cls = shared_session._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_cls.ofRows(
            cloned_session._jsparkSession, stream_df._jdf.queryExecution().analyzed()
        ),
        cloned_session,
    )
