"""Jobs that connect operators, streams and models to input tables and output directories.

A job is a function ``job(spark, data_dir)`` that returns its result as a DataFrame. Jobs that
write also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. When rerun with the same ``output_dir``, batch jobs overwrite their tables
and streaming jobs resume from their checkpoint. Streaming jobs process the available data and
return; with ``trigger=LIVE_TRIGGER`` they ingest new files every five seconds until stopped.

Jobs whose result can be expressed in SQL have a ``<job>.sql`` alongside; see :mod:`.expected`.
"""
