"""rill: ingest, decode, join, aggregate and deliver streams with Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark column expressions, so the same code serves static tables and
Structured Streaming queries, and Catalyst plans all of it.

Subpackages:

* ``rill.functions``  column expressions (lenient numbers, Java-style
  splitting, strict dates, typed JSON fields).
* ``rill.sources``    readers for tables, landed files, message-log records
  and ordered table replay.
* ``rill.operators``  record decoders, filters, joins and aggregates.
* ``rill.streaming``  running queries to completion, sinks, keyed stores.
* ``rill.plans``      the ready-made jobs, one function per job.
"""

__version__ = "0.1.0"
