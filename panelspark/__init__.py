"""panelspark: panel time-series preparation, profiling, modelling and forecasting on Spark.

A panel is many parallel monthly series, each identified by a few key columns
(here guest residence, accommodation sector and reporting unit). Every operator is a
function from DataFrame to DataFrame, or a ``pyspark.ml`` estimator, so the work runs on
the cluster and only fitted parameters and small reports reach the driver.
"""

__version__ = "0.1.0"
