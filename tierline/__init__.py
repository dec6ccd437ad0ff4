"""tierline: loyalty-programme member and redemption processing on Spark.

The library is a set of ``DataFrame -> DataFrame`` building blocks plus a few
jobs that compose them.  It never starts or stops a Spark session; callers pass
the session, the input folder and run parameters (as-of date, batch id, run
timestamp) explicitly so that results never depend on the wall clock.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
