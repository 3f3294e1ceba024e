"""End-to-end jobs.

Each job comes in two layers: a transform from input DataFrames to the
result (usable on tables and, where Spark allows, on streams), and a
``run_*`` function taking ``(spark, folder)`` that reads the stored tables
of ``folder`` and returns the result DataFrame.
"""
