"""tidemark: click-stream and event-stream analytics as PySpark DataFrame jobs.

Subpackages: ``sources`` (readers), ``functions`` (Column expressions and UDF
plumbing), ``plans`` (reusable scalable plans), ``operators`` (DataFrame to
DataFrame operators), ``streaming`` (stream runners and state), ``sinks``
(writers) and ``jobs`` (the jobs over the click-stream tables).
"""

__version__ = "0.1.0"
