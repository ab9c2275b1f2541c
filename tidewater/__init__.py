"""tidewater: event-feed analytics as Spark DataFrame jobs.

Keyed event-time windows with watermarks and allowed lateness, sessions,
stateful threshold alerts, organisation burst and inactivity monitoring,
word-frequency analytics and taxi ride/fare reports.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst plans it and the work is partitioned across the cluster.
"""

__version__ = "0.1.0"
