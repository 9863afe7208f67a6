"""trestle: movie-rating analytics, intrusion classification and traffic telemetry on Spark.

The package is a set of DataFrame-to-DataFrame functions grouped by role:

* ``sources``   – table readers with declared schemas, text/CSV sinks.
* ``functions`` – column expressions (white-space stripping, decimal parsing,
  two-decimal formatting, telemetry payload decoding).
* ``operators`` – reusable relational building blocks (ordinals over an
  arrival order, bounded rolling means, joins, ML stages, user-code hooks).
* ``plans``     – the named jobs, each a function of ``(spark, table_dir)``.
* ``streaming`` – Structured Streaming forms of the telemetry jobs.
"""

__version__ = "0.1.0"
