"""Entry points over a folder of tables.

Every function takes ``(spark, folder)`` -- the folder holding ``<table>.parquet``
files -- plus the analysis' parameters, and returns a DataFrame.  The ``*_run`` jobs
(and the parsing, deduplication and round-trip jobs) also write their results into a
new, committed run folder below the session's shared folder (``spark.checkpoint.dir``,
see :mod:`tablewise.sources.sinks`); the ``*_run`` jobs return one row per written
table with its row count.  :mod:`tablewise.cli` runs them from the command line.
"""
