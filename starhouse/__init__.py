"""Star-schema warehouse for book price arbitrage, built on Spark.

The package turns a shop's order exports and a history of scraped prices
into two facts (sales, price observations) and three dimensions (time,
order, book), checks them, publishes them, and answers reporting and
price-history questions on top of them.

Subpackages:

* ``functions`` -- column expressions that turn export text into typed values.
* ``sources``   -- readers and writers: raw tables, CSV exports, JDBC, file layouts.
* ``operators`` -- reusable DataFrame operators: per-key de-duplication, dense
  keys, bucketed sequence windows, as-of lookups, graph components, checks.
* ``plans``     -- the warehouse builders, refresh jobs and reports.
* ``streaming`` -- Structured Streaming jobs over the scrape landing area.
* ``jobs``      -- one entry point per named job, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
