"""tableforge: validated ELT for football transfer listings on Apache Spark.

The package is a set of DataFrame operators (``operators``), column expressions
(``functions``), readers and writers (``sources``), composed jobs (``plans``) and
Structured Streaming jobs (``streaming``). ``jobs`` exposes every job as a
function of ``(spark, data_dir)``.
"""

__all__ = ["constants", "schemas", "session"]
