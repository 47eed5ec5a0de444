"""Spark-native order-book spread monitoring and user-activity warehouse.

Two pipelines share this package:

* order books: captured exchange replies are unwrapped and landed as NDJSON,
  scanned back, deduplicated and turned into a bid-ask spread report that is
  published in 10-minute slots and checked against a spread threshold, in
  batch or as Structured Streaming jobs;
* warehouse: deposit, withdrawal and application-event exports are placed on
  the day written in their text and summarised into two daily facts and a
  user dimension, which answer questions about activity, logins and flows.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst prunes columns, pushes filters and plans the
shuffles. Reading and writing happen only in ``sources``, ``sinks``, ``plans``
and ``streaming``.
"""

__version__ = "0.1.0"
