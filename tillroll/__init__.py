"""tillroll: Spark jobs for a restaurant chain's sales and expense records.

Layers: ``sources`` (landing files, dimensions, tables, sinks), ``functions``
(column expressions), ``operators`` (DataFrame-to-DataFrame steps),
``plans`` (jobs over a data folder) and ``streaming`` (the incremental load).
"""

__version__ = "0.1.0"
