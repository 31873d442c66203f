"""revspark: subscription-revenue and card-fraud analytics on Apache Spark.

Sub-packages:

* ``sources``   - declared schemas of the raw tables, readers and writers.
* ``functions`` - column expressions shared by many jobs (rounding, month arithmetic, risk levels).
* ``operators`` - reusable DataFrame operators Spark lacks as a single call (exact running totals
  over a global order, global ranks and tiles, month-interval expansion, rolling event-time windows,
  ranking metrics, drift statistics).
* ``plans``     - the analytics jobs themselves: the revenue warehouse, RFM, cohorts, forecasts, churn,
  fraud features, fraud models and score monitoring.
* ``streaming`` - the same logic under Structured Streaming.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers run them even when the package is not
    installed on the executors (installing it or shipping it with ``--py-files`` works as well)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
