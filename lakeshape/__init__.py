"""lakeshape: lakehouse jobs expressed as Spark DataFrame and Structured Streaming plans.

Sub-packages:

* ``sources``   – readers for the raw inputs (star tables, delimited files, event feeds)
                  and a small helper that names tables in a shared warehouse folder.
* ``functions`` – ``Column -> Column`` helpers built from Spark's native expressions.
* ``operators`` – ``DataFrame -> DataFrame`` building blocks (rules, change feeds,
                  sequence scans, components, pair counting, windows).
* ``plans``     – the batch jobs of each pipeline (sales, population, stores, orders, bikes).
* ``streaming`` – the streaming jobs (bike fan-out, dock state, relay, order events).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
