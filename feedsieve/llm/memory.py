"""Release unused resident memory in long-running applications.

The driver processes also train models and handle bounded-size tables, and Python workers are reused
across tasks. Their allocators retain memory freed by that work and by the JVM's JIT compiler, and
it still counts toward the container's memory limit.
"""

import gc

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

_DIAGNOSTIC_COMMANDS = "com.sun.management:type=DiagnosticCommand"


def release_freed_buffers() -> None:
    """Release memory freed by Arrow and NumPy to the OS. Takes a few milliseconds."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def release_unused_memory(spark: SparkSession) -> None:
    """Release the driver's unused Python and JVM memory to the OS. Executors are not affected.

    Triggers garbage collection in both processes, so call it between major job steps, not in loops.
    """
    gc.collect()
    release_freed_buffers()
    spark.sparkContext._jvm.java.lang.System.gc()
    run_jvm_command(spark, "systemTrimNativeHeap")


def run_jvm_command(spark: SparkSession, command: str) -> str | None:
    """Run a JVM diagnostic command and return its output, or None if it is not supported."""
    jvm = spark.sparkContext._jvm
    new_array = spark.sparkContext._gateway.new_array
    # Use reflection on the interface because the implementation class is not accessible from Py4J.
    interface = jvm.java.lang.Class.forName("javax.management.MBeanServer")
    invoke_method = next(
        method for method in interface.getMethods() if method.getName() == "invoke"
    )
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    arguments = new_array(jvm.java.lang.Object, invoke_method.getParameterCount())
    arguments[0], arguments[1] = (
        jvm.javax.management.ObjectName(_DIAGNOSTIC_COMMANDS),
        command,
    )
    try:
        return invoke_method.invoke(mbean_server, arguments)
    except Py4JError:
        return None
