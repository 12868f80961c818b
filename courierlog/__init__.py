"""courierlog: Spark jobs over a delivery service's order status log.

The library loads status events (from Parquet or uploaded CSV text), rebuilds each
order's path from request to doorstep, credits stage times to the partner who
finished each stage, and publishes monthly partner and customer summaries plus a
set of operational and data-quality reports. Every job is a composition of
DataFrame operations, so Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["jobs"]
