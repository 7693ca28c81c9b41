"""Jobs that read tables from a ``source`` folder, apply operators and return a result.

Each job takes ``(spark, source)`` and optional settings. Jobs that write tables also take a
``destination`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
