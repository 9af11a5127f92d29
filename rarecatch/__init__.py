"""rarecatch: rare-event (fraud) analytics on Spark SQL and MLlib.

The package turns a flat table of card authorisations into balanced,
reproducible model inputs, fits and scores MLlib models, and reports
classification and clustering quality as DataFrames.  Every operator is a
function over DataFrames; the caller owns the SparkSession.

Subpackages:

* ``sources``    -- typed readers for the transaction, score and landing tables,
                    and parsers for delivered CSV / JSON-lines text.
* ``functions``  -- column-level building blocks: the salted hash, feature
                    lists, flag encoding, safe ratios.
* ``operators``  -- table-level operators: deduplication, profiling, exact and
                    approximate sampling, model fitting and evaluation.
* ``plans``      -- end-to-end jobs that read tables from a folder and return
                    a result DataFrame (one per report).
* ``streaming``  -- Structured Streaming versions of the running reports.
"""

__version__ = "0.1.0"
