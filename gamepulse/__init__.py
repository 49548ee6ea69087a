"""gamepulse: game-catalog and player-engagement analytics on Spark.

The library turns landed store answers (catalog pages, app details, review
summaries, player-count pages) and flat staging tables into validated core
tables, keeps them current run after run, and computes lifecycle curves,
profiles and reports as plain DataFrame functions and Spark SQL views.

Layout:

* ``sources``   -- typed readers and writers (staging tables, payloads, CSV,
  run partitions, snapshots, clustered layout).
* ``functions`` -- column expressions (release dates, prices, numbers,
  month ages, price tiers) and the executor-side HTML table reader.
* ``operators`` -- DataFrame-to-DataFrame steps: extraction, incremental
  bookkeeping, core cleaning, quality checks, analytics, statistics.
* ``plans``     -- whole jobs that read tables from a folder and return or
  write results (core load, ingest runs, view publishing, upserts).
* ``streaming`` -- Structured Streaming versions of the ingest and upkeep jobs.
"""

__version__ = "0.1.0"
