"""sheaf: build and query an agricultural star schema with Spark DataFrames.

The package stages raw CSV lines, CSV files and JSON Lines series into typed
tables, derives dimensions and a fact with repeatable surrogate keys, checks
row counts and key constraints before publishing, lays tables out for fast
joins and year-range scans, and answers the questions the schema was built
for (trends, leading crops, correlations).

Layout:

* ``sheaf.schema``      table specifications (types, keys, references, layout)
* ``sheaf.sources``     readers: CSV lines and files, JSON Lines series
* ``sheaf.functions``   column expressions (UTF-8 repair, timestamps, statistics)
* ``sheaf.operators``   generic DataFrame operators (keys, joins, quality, profiles)
* ``sheaf.tables``      sinks, table layout, versioned publishing, catalog tables
* ``sheaf.plans``       the agricultural model: staging, dimensions, fact, refresh,
                        analyses, and the jobs that run them over a source folder
* ``sheaf.streaming``   continuous staging and running totals
"""

__version__ = "0.1.0"
