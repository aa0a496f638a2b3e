"""Author and book catalog jobs on Spark.

The package turns a roster of authors and narrators, a table of already
fetched web pages and a table of web-search answers into a book catalog,
keeps that catalog up to date run after run, fills in people's links and
publishes per-author reports and exports. Every job is a DataFrame plan:

* ``functions``  column expressions (stripping, URLs, dates, series) and the
  HTML helper used inside Arrow batches;
* ``operators``  table-level steps (roster cleaning, extraction, catalog
  upkeep, reporting, link selection);
* ``sources``    readers and writers (tables, CSV, JSON, workbooks, catalog
  snapshots, exports);
* ``plans``      runnable jobs that read a folder of tables and compose the
  operators;
* ``streaming``  Structured Streaming versions of the extraction jobs.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks (Arrow batch decoders, stream batch writers)
# are shipped with the task by value, so Python workers need not have this
# package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
