"""storeline: online-shop analytics as Spark DataFrame jobs.

The package turns a shop's stored tables (catalog, orders, escrow, accounts)
and the raw request logs its services receive into reports, verdict tables
and new table versions.  Every job is a plain function from DataFrames to a
DataFrame, so Catalyst plans the whole pipeline and the work scales with the
cluster.

Layout:

* ``sources``   -- declared schemas, table loading, log landing, sinks
* ``functions`` -- column-level helpers (JSON fields, wallets, emails, CSV
                   records, search patterns, consecutive ids)
* ``operators`` -- the jobs themselves, grouped by business area
* ``streaming`` -- Structured Streaming versions of the log-driven jobs
* ``plans``     -- runnable entry points: (spark, store_root) -> DataFrame,
                   plus write steps and a command line
"""

from storeline.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
