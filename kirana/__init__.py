"""kirana: Spark jobs for the operations data of a B2B marketplace.

The package turns the daily fulfilment snapshot, the margin table, the ad-click
orders, the conversion log and the chat-widget exports into reports, model
inputs, restated conversion values and flat message tables.  Every job is a
composition of DataFrame operations, so Catalyst plans it and Spark runs it
across the cluster.

Layout:

* ``sources``    fixed-schema readers and table writers (Parquet, JDBC, CSV)
* ``functions``  column expressions shared by the jobs (status classes, modes,
                 integer reading, formatting)
* ``operators``  reusable DataFrame operators (bucketed sums, total rows,
                 ranked top-k, sketches, connected components, upserts)
* ``plans``      the batch jobs, one function per report or table
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
