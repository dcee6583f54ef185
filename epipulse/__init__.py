"""epipulse: daily case reports and social posts as Spark DataFrame jobs.

The package turns raw report CSV lines and post text lines into typed case
tables, daily trends, map snapshots, per-country word and hashtag digests,
weekly joins, leaderboards and run-ledger audits.  Every operator is a
``DataFrame -> DataFrame`` function, so one plan covers one day or a whole
history and Catalyst decides the physical strategy.

Sub-packages:

* ``sources``   – reading landed line tables, report layouts, sinks.
* ``functions`` – column expressions (lenient casts, tokenizers, dates).
* ``operators`` – relational building blocks (totals, deltas, top-k, ...).
* ``plans``     – end-to-end jobs that take a table folder and return results.
* ``streaming`` – incremental loads built on Structured Streaming.
"""

__version__ = "0.1.0"
