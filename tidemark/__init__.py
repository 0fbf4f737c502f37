"""tidemark: dimensional marts, table operators and data-quality checks on Spark.

The library turns raw shop tables (customers, orders, payments, visits and
subscriptions) into staged views and stored marts, refreshes them
incrementally, and checks them.  Every public function takes and returns
Spark DataFrames or Columns, so the work stays in Catalyst and Tungsten and
scales with the cluster.

Subpackages:

* ``sources``   -- reading raw files with declared schemas, CSV seeds, the
  catalog, and the sinks (views, versioned tables, failure stores, audit log).
* ``functions`` -- column expressions: money, keys, NULL-safe arithmetic,
  buckets, distance, URL parts, slugs.
* ``operators`` -- table operators: projection, pivot, unpivot, unions,
  deduplication, generators, incremental selection and merge, ordering.
* ``checks``    -- validators, generic data checks, suites and profiles.
* ``plans``     -- the staging models, marts, incremental refresh and builds.
* ``streaming`` -- Structured Streaming jobs over the raw feeds.
* ``jobs``      -- one runnable job per named query, reading a folder of
  Parquet tables.
"""

__version__ = "0.1.0"
