"""hexflow: analytics on hexagonal-grid tables with Spark DataFrames.

The library works on two tables that describe a grid as a directed graph --
a cell table keyed by ``dggid`` and an edge table of ``(cid, nb)`` neighbour
pairs -- plus point, wind and raster-sample layers.  It cleans raw exports,
places points in cells, derives edges and layers, aggregates over
neighbours, and runs a threshold spread process (a cellular automaton) as a
sequence of distributed joins and aggregations.

Subpackages:

* ``sources``   -- reading, validating and writing the input tables.
* ``functions`` -- column expressions (parsing, weights, the state machine).
* ``operators`` -- DataFrame-to-DataFrame operators on cells and edges.
* ``plans``     -- jobs that read a folder of tables and run a whole query.
* ``streaming`` -- incremental ingestion of satellite detections.
"""

__version__ = "0.1.0"
