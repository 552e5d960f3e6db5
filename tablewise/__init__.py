"""tablewise: batch and streaming analytics for tables and line-oriented text, on Spark.

The package is layered:

* ``sources``   -- reading and writing tables, CSV folders and plain-text folders,
  with schema checks for the domain tables.
* ``functions`` -- column expressions (strict integer parsing, Java-style splitting,
  control-character stripping) built only from Spark's built-in functions.
* ``operators`` -- reusable DataFrame operators: top-k, per-group winners with ties,
  skew-safe ranks, conditional shares, cohort gaps, unpivots, header removal.
* ``plans``     -- the analyses: DataFrame in, DataFrame out, one function per question.
* ``jobs``      -- entry points that take ``(spark, folder)``, load the tables from that
  folder, run a plan and, for the ``*_run`` jobs, write their outputs.
* ``streaming`` -- Structured Streaming versions of the ingestion and running totals.
* ``cli``       -- ``python -m tablewise JOB FOLDER``: run a job from the command line.
"""

__all__ = ["sources", "functions", "operators", "plans", "jobs", "streaming"]
