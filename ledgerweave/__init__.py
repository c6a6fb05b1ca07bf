"""ledgerweave: collate client and financial exports with Spark.

The library turns the collation of two exports -- keep configured columns,
filter by a value list, inner-join on a key, rename and drop columns, export
CSV -- into lazy DataFrame functions that run unchanged on a laptop or on a
cluster.  Landed CSV files kept as one row per physical line are parsed into
typed records with plain Spark expressions, and the same collation runs as a
Structured Streaming job while files or records keep arriving.

Subpackages:

* ``functions``  -- column-name handling and CSV field expressions.
* ``operators``  -- filters, joins and audit aggregates over DataFrames.
* ``sources``    -- CSV reading and writing, and the landed-line parser.
* ``plans``      -- the collation spec, the collation plan and the jobs.
* ``streaming``  -- incremental versions of the collation and the loader.
"""

__version__ = "0.1.0"
