"""Structured Streaming forms of the telemetry jobs.

Every job takes a source (a topic folder of message files, or a Kafka topic), an output
folder and a checkpoint folder, so a stopped job resumes where it stopped. The
``(spark, table_dir)`` functions run each job over a table with ``availableNow`` and
return what it wrote.
"""
