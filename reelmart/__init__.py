"""reelmart: Spark batch and streaming jobs that turn raw film-catalogue data into
analysis-ready tables.

The package is organised by role:

* ``functions``  column expressions (cleaning, typing, JSON, dates)
* ``sources``    readers for landed tables, delimited lines, JSON batches and key lists
* ``sinks``      Parquet, raw-zone, JSON-batch and key-list writers
* ``operators``  DataFrame-in, DataFrame-out building blocks (filters, numbering,
                 dimensional modelling, enrichment joins, profiling)
* ``plans``      the film jobs composed from those blocks
* ``streaming``  incremental versions of the jobs on Structured Streaming
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
