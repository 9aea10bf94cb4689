"""Event-time user-behaviour analytics on Spark.

The package turns raw activity logs (behaviour events, message-topic feeds, web server
lines, marketing events, ad clicks, logins, orders and payment receipts) into the
reports a shop's data team runs: trending items and pages over sliding windows,
traffic and visitor counts, marketing and regional ad activity, click-fraud caps,
login-failure warnings, order timeouts and payment reconciliation.

Layout:

* ``sources``   typed readers and parsers for each log, plus table, stream and topic sinks
* ``functions`` column expressions (time conversion, visitor bitmap offsets, URL filters, text)
* ``operators`` reusable DataFrame operators (sliding windows, top-N, arrival watermarks,
  ordered neighbours, frequency caps, joins)
* ``plans``     the analyses, each a ``DataFrame -> DataFrame`` function plus a runner
  that reads a folder of tables
* ``streaming`` Structured Streaming forms of the jobs that run continuously
"""

__version__ = "0.1.0"
