"""ledgerlake: Spark jobs for an insurance marketplace's event and order data.

The library turns a keyed event log, a user dimension, operational order tables and
their change log into a raw event table, revenue rollups, mirrored order tables, a wide
purchase table and data-quality results. Every job is a DataFrame plan that Spark
partitions and shuffles; Python only composes the plans and reads back check results.

Layout:

* ``functions``  column expressions: strict JSON decoding, fingerprints, times, draws.
* ``sources``    readers for log tables, dimensions, operational tables and files.
* ``operators``  ``DataFrame -> DataFrame`` transformations shared by batch and stream.
* ``streaming``  Structured Streaming jobs (ingest, rollup, mirrors, convergence).
* ``quality``    declarative data-quality checks and their suite.
* ``plans``      named jobs over a folder of tables, one function per job.
"""

from ledgerlake.session import prepare, storage_root, run_dir

__all__ = ["prepare", "storage_root", "run_dir"]
