"""quarry: warehouse marts, insurance ID cards, claim backfills and audit logs as Spark jobs.

The library is a set of functions over DataFrames. Each data product is declared with the
DataFrame API so that Catalyst prunes columns, pushes filters into the Parquet scans and
picks join strategies; adaptive query execution re-plans joins and shuffle sizes at run time.

Layout:

- ``quarry.sources``: declared table schemas, Parquet loading, a versioned table store with
  all-or-nothing publication, CSV report export and a partitioned JDBC reader.
- ``quarry.functions``: column expressions (ages, income bands, card date formats, member ids,
  text keys, GUID normalisation) and their SQL registrations.
- ``quarry.operators``: reusable relational building blocks (first row per key, validity-range
  lookups, EAV pivots, guarded updates, incremental totals, key and column checks,
  surrogate keys, list splitting, XML event shredding).
- ``quarry.plans``: the data products themselves: the sales warehouse marts, ID cards, the
  claim registration backfill, product reports and the schema-change audit log.
- ``quarry.streaming``: continuous versions of the totals, the model-region series, the ID-card
  jobs and the audit log, built on Structured Streaming with ``foreachBatch``.
"""

__version__ = "0.1.0"
