"""The corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from graphweft.filesystem import resolve_hadoop_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}
# Default Parquet row group size, and the minimum input size that justifies a separate task.
_ROW_GROUP_BYTES, _TASK_BYTES = 128 << 20, 1 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a directory, without inferring its schema.

    Row groups are not splittable, so a file that may contain only one is repartitioned by id.
    Otherwise a single core would process all of its texts.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    file_size = (
        filesystem.getFileStatus(hadoop_path).getLen()
        if filesystem.isFile(hadoop_path)
        else 0
    )
    n_partitions = min(file_size // _TASK_BYTES, spark.sparkContext.defaultParallelism)
    return (
        df.repartition(n_partitions, df.columns[0])
        if n_partitions > 1 and file_size <= _ROW_GROUP_BYTES
        else df
    )
