"""ringlens: phone call record analytics on Spark.

Carrier reports arrive as one JSON text line per subscriber upload. ringlens
parses them tolerantly, sets damaged lines aside, deduplicates subscribers and
calls across repeated uploads, builds a directed who-calls-whom graph with
per-number statistics, and scores numbers by their contact with watchlists of
overdue borrowers.

Layout:

* ``sources``   readers of raw tables and exported CSV text, and writers.
* ``functions`` column expressions shared by the operators.
* ``operators`` ``DataFrame -> DataFrame`` transformations.
* ``plans``     jobs that read the tables of a data folder and run operators.
* ``streaming`` the incremental (Structured Streaming) form of call dedup.

Every operator is built from Spark built-ins, so Catalyst sees the whole plan
and no Python runs per row.
"""

__version__ = "0.1.0"
