"""Staging tables for an operator's intermediate results."""

import ctypes
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from airloom.sources.scratch import scratch_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The MBean operation behind `jcmd <pid> System.trim_native_heap`.
_JVM_COMMANDS = "com.sun.management:type=DiagnosticCommand"
_TRIM_COMMAND = "systemTrimNativeHeap"

# zstd compresses text better than the default codec, and dictionary encoding does not help hashes.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.dictionary.page.size": 16 * 1024,
}


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage, clean up its shuffle files, and read it back.

    Later steps recover from the staged table, so an operator only needs disk space for its largest
    step. Freed memory is also released so that it does not accumulate over a long pipeline.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    _release_freed_memory(spark)
    return spark.read.schema(df.schema).parquet(path)


def _release_freed_memory(spark: SparkSession) -> None:
    """Return native memory freed by this process and the session's JVM to the OS.

    The C allocator keeps each arena at its peak size, including working memory used by the JIT
    compilers or a tokenizer. Garbage collection cannot reclaim that memory.
    """
    # Best effort: only glibc and newer JVMs support these calls, and results do not depend on them.
    with suppress(OSError, AttributeError):
        ctypes.CDLL("libc.so.6").malloc_trim(ctypes.c_size_t(0))
    with suppress(Py4JError):
        _run_jvm_command(spark, _TRIM_COMMAND)


def _run_jvm_command(spark: SparkSession, command: str) -> None:
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0], arguments[1] = jvm.javax.management.ObjectName(_JVM_COMMANDS), command
    # Py4J cannot access JDK-internal classes, so look up the method on the public interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    invoke.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )
