"""Spark-native analytics for model-governance review and task data.

The package turns raw extracts of a deployment-signoff workflow (reviews,
their links, workflow tasks and assignments) into denormalised reports, keeps
typed Parquet tables in shape, and loads versioned data batches incrementally
against a ledger.  Every job is a DataFrame plan: Spark partitions, shuffles and
optimises the work; nothing is gathered on the driver beyond small, bounded
summaries.

Subpackages:

* ``sources``    -- typed table readers, snapshot table store, batch listings
* ``functions``  -- column expressions (codes, flags, names, time stamps)
* ``operators``  -- reusable DataFrame operators (lookups, numbering, latest
                    versions, constraints, graph closure, load bookkeeping)
* ``plans``      -- the jobs themselves, one function per published result
* ``streaming``  -- Structured Streaming versions of the change-feed jobs
"""

__version__ = "0.1.0"
