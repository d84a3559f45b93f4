"""librarium: curate a bibliographic catalogue and search its covers, as Spark jobs.

The package is organised by role:

* ``functions`` -- column expressions (payload parsing, year and page reading,
  cover URLs, vector checks and text forms of vectors).
* ``sources`` -- readers and writers: tab-separated dumps, delta-file lines,
  staged CSV shards, reports and the vector collection table.
* ``operators`` -- DataFrame-to-DataFrame building blocks: edition filters,
  profiles, revision merging, cover decoding and embedding, exact and
  inverted-file vector search.
* ``plans`` -- end-to-end jobs composed from the operators.
* ``streaming`` -- the incremental versions of the catalogue, curation,
  search and cover jobs on Structured Streaming.

Every function takes and returns DataFrames (or Columns); none collects a
table to the driver.
"""

import sys

__all__ = ["functions", "sources", "operators", "plans", "streaming"]


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value when Spark sends them to Python workers.

    The batch functions run by ``mapInPandas`` and ``applyInPandas`` then
    carry their own code, so executors need no installed copy of the package.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
