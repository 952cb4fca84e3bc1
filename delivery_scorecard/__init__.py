"""Supplier delivery scorecard on Spark.

Measures per purchase-order line whether a supplier delivered on time, in full and in quality,
scores the lines against rule tables, reports them by supplier, site, category and week, and
publishes the results. Everything is expressed with DataFrame operations so the jobs scale out.
"""

__version__ = "0.1.0"
