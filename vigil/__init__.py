"""vigil: security-log and document analytics as composable Spark DataFrame jobs.

Subpackages:

* ``vigil.sources``   - readers and writers (request logs, capture files, access logs,
  stored documents, CSV reports).
* ``vigil.functions`` - Column-expression builders (Python-compatible regex pieces,
  URL/HTML decoding, IPv4 arithmetic, timestamp parsing).
* ``vigil.operators`` - DataFrame -> DataFrame operators (detectors, burst windows,
  labels, rankings, evidence, annotation, bias signals, corpus statistics, sketches).
* ``vigil.plans``     - end-to-end jobs over a folder of Parquet tables; every job is a
  function ``(spark, data_dir) -> DataFrame``.
* ``vigil.streaming`` - Structured Streaming versions of the per-request jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialize this package's Python functions (UDF bodies, file parsers) by value.

    Executors then run the pandas UDFs and ``mapInPandas`` steps without the package being
    installed on them.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
