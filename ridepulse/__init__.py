"""ridepulse: rider activity profiles and churn scoring on Spark.

The library turns a ride-hailing service's searches, bookings, cancellations and
rides into one cumulative activity profile per rider, folds each new batch into
the stored profile, selects data by local-time reporting windows, and trains and
applies a stacked MLlib classifier that flags riders likely to leave.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the Parquet scans
and plans the shuffles.  Time is always an argument; no table data is collected
to the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
