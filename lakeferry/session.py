"""Build a Spark session with the recommended settings for lakeferry jobs."""

from __future__ import annotations

import contextlib
import functools
from collections.abc import Callable, Mapping

from py4j.java_gateway import JavaGateway
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Tables are copied concurrently, and small tables should not queue behind large ones.
    "spark.scheduler.mode": "FAIR",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Many table schemas are processed at once, and the codegen cache defaults to only 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming state is kept per table or attempt and never expires, so it must not live in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` extend and override ``DEFAULT_SETTINGS``."""
    builder = SparkSession.builder.appName("lakeferry").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@functools.lru_cache(maxsize=1)
def _get_native_trim_command(gateway: JavaGateway) -> Callable[[], str]:
    """Return a callable that runs the JVM's ``System.trim_native_heap`` command through JMX."""
    java = gateway.jvm.java
    management = gateway.jvm.javax.management
    methods = java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke").invoke
    arguments = gateway.new_array(java.lang.Object, 4)
    arguments[0] = management.ObjectName("com.sun.management:type=DiagnosticCommand")
    arguments[1] = "systemTrimNativeHeap"
    mbean_server = java.lang.management.ManagementFactory.getPlatformMBeanServer()
    return functools.partial(invoke, mbean_server, arguments)


def release_native_memory(spark: SparkSession) -> None:
    """Ask the driver JVM to return freed native memory to the OS. No-op if unsupported.

    The C allocator retains each thread's arena at peak size, which adds up over many statements.
    """
    with contextlib.suppress(Py4JError, PySparkException):
        _get_native_trim_command(spark.sparkContext._gateway)()
