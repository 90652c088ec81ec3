"""lethe: multi-tenant data retention on Spark.

Given the tables of a hosted phone platform (tenants, call records, recordings,
faxes, voicemail), a listing of stored files and a table of retention rules,
lethe works out which rows have expired, which survive and which files should
go with them. Planning is side-effect free; writing survivors and manifests is
a separate, explicit step.

Layout:

* ``lethe.sources``   - table specs and loading, file listing, sinks.
* ``lethe.functions`` - column expressions (cutoffs, paths, globs, text).
* ``lethe.operators`` - tenant scopes, expiry joins, file matching.
* ``lethe.plans``     - rule validation, tiers, family jobs, the full run, reports.
* ``lethe.streaming`` - the same jobs over tables that arrive as streams.
* ``lethe.runs``      - each job with its standard parameters over a folder of tables.
"""

from lethe.functions.time import DEFAULT_AS_OF, as_instant

__all__ = ["DEFAULT_AS_OF", "as_instant"]
