"""Product popularity analytics for retail till logs, built on Spark DataFrames.

A product's popularity is the number of distinct customers who bought it
(quantity above zero), in one country or in all of them.  The package reads
raw comma-separated till logs or typed sales tables, validates and parses
them, and answers popularity questions as lazy DataFrames: counts, rankings,
full listings, per-country breakdowns, approximate answers for very large
logs, text reports, incremental table maintenance and streaming updates.

Modules:

* ``tillpop.functions`` - column expressions (field splitting, strict integers,
  report line formats).
* ``tillpop.sources`` - text and table readers, versioned output folders.
* ``tillpop.operators`` - DataFrame -> DataFrame building blocks.
* ``tillpop.plans`` - whole jobs over a folder of tables or a log folder.
* ``tillpop.streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
