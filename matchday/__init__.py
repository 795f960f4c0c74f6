"""matchday: football league analytics as Spark DataFrame jobs.

The library turns saved league pages and raw load tables into a star schema,
league tables, per-match factors, player scores and season reports.  Every
job takes DataFrames (or a folder of tables) and returns a lazy DataFrame,
so one season and a thousand competitions run through the same plan.

Layers:

* ``matchday.sources``   - reading raw tables and saved HTML pages
* ``matchday.functions`` - shared column expressions (keys, parsing, rates)
* ``matchday.operators`` - the jobs: cleaning, warehouse, analytics, reports
* ``matchday.plans``     - stored runs (warehouse, analytics, scrape, league)
* ``matchday.streaming`` - page and match streams
"""

__all__ = ["SCOPE"]

#: Columns that identify one league season; every grouping carries them.
SCOPE = ("competition", "season")
