"""tarmac: airline booking allocation and table normalization on Apache Spark.

The package turns raw booking records into flights, seats, reservations and
check-ins (first come, first served, with upgrades, downgrades and splits),
and profiles any wide table for functional dependencies, keys and normal
forms before splitting it without loss.  Every job is a DataFrame plan that
runs on the executors; nothing but small verdict rows reaches the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
