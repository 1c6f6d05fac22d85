"""Batch jobs, one sub-package per pipeline. Each query function takes
``(spark, base)`` where ``base`` is the folder holding the landed tables, and
returns a DataFrame; jobs that must leave tables behind write them to a
:class:`~lakeshape.sources.Lakehouse` below the shared folder."""
