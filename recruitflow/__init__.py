"""recruitflow: hourly recruitment-advertising funnel analytics on Apache Spark.

Tracking events (clicks, conversions, qualified and unqualified applications)
are ingested from a message topic, stored in an event table and rolled up into
an hourly warehouse fact per job, publisher, campaign, group and hour. Every
step is a DataFrame job, so the same code runs in local mode and on a cluster.
"""

__version__ = "0.1.0"
