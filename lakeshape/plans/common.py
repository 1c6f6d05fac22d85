"""Helpers shared by the jobs."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import SparkSession

from lakeshape.session import ensure_checkpoint_dir, run_dir
from lakeshape.sources.lakehouse import Lakehouse


def job_lakehouse(spark: SparkSession, job: str, schema: str = "dbo") -> Lakehouse:
    """A fresh warehouse schema for one run of ``job`` below the shared folder.

    The schema name gets a suffix of its own so that runs in one session never
    share tables; pass the returned object on to rerun a job against the same tables.
    """
    ensure_checkpoint_dir(spark)
    return Lakehouse(spark, run_dir(spark, job), schema=f"{schema}_{uuid.uuid4().hex[:12]}")


def read_sql(package_file: str, name: str) -> str:
    """Text of ``<name>.sql``, the plain-SQL statement of a query, stored beside its module."""
    return (Path(package_file).parent / f"{name}.sql").read_text()
