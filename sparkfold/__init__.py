"""sparkfold: sales price-trend analytics, exact nearest-neighbour classification and
constraint-checked loading, written as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- declared table schemas, table readers and path-based table writers.
* ``functions`` -- column expressions (adjusted price, distances, flag parsing, text narrowing).
* ``operators`` -- reusable DataFrame operators (weighted averages, top-k per group, grid
  k-NN search, constraint checks, reply-chain resolution).
* ``plans``     -- end-to-end jobs over the sales, flower and blog tables.
* ``streaming`` -- Structured Streaming loaders that keep tables current as files arrive.
"""

__version__ = "0.1.0"
