"""Spark-native securities warehouse and end-of-day pricing engine.

The package is organised by role:

* ``sources``   - reading market tables, paged JSON, CSV landings, JDBC, and the
  versioned table writer used for every published table.
* ``functions`` - column expressions: decimal tick rounding, the working-day
  calendar, exercise-ratio parsing.
* ``operators`` - reusable DataFrame operators: point-in-time filters, top-1 per
  key, as-of and range joins, SCD2 merge, upsert, data-quality reports.
* ``plans``     - the jobs themselves: warehouse loads, next-day pricing,
  corporate-action back-adjustment and intraday analytics.
* ``streaming`` - Structured Streaming jobs over intraday trades.

Every job takes and returns whole-market DataFrames; nothing loops over
securities on the driver.
"""

__all__ = ["config"]
