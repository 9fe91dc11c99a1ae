"""xylem: a Spark-native catalog of tree-volume equations.

The library turns hand-kept spreadsheet workbooks of tree-volume equations
(delivered as a cell table, or as XLSX files) into a clean, typed equation
catalog, publishes it as a star schema, and applies the catalog to field
measurements of trees at any scale.  Every operator is a plain
``DataFrame -> DataFrame`` or ``Column -> Column`` function, so the work runs
as ordinary Spark jobs (scans, joins, aggregations, windows and streams).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
