"""Limit growth of the Spark driver's resident memory over a long sequence of jobs."""

import gc
from contextlib import suppress

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def release_unused_memory(spark: SparkSession) -> None:
    """Release unused memory from the driver's Python and JVM processes to the operating system.

    Garbage collection also lets Spark clean up the broadcasts and shuffle files of finished jobs. Off-heap, the C
    allocator retains memory freed by the JIT compiler, which counts against a container's limit until the native
    heap is trimmed. On JVMs without a trim command, only garbage collection runs.
    """
    gc.collect()
    pa.system_memory_pool().release_unused()
    spark._jvm.System.gc()
    with suppress(Py4JJavaError):
        _run_diagnostic_command(spark, "systemTrimNativeHeap")


def _run_diagnostic_command(spark: SparkSession, command: str) -> str:
    """Run a JVM diagnostic command via the public MBeanServer interface, since Py4J can't access its implementation."""
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    args = new_array(jvm.Object, 4)
    args[0], args[1] = (
        jvm.javax.management.ObjectName("com.sun.management:type=DiagnosticCommand"),
        command,
    )
    return invoke_method.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), args
    )
