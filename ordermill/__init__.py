"""ordermill: daily order analytics for an online shop, built on Spark.

The package turns raw shop feeds (customer and product snapshots, daily
orders files, a clickstream log) into a cleaned star schema, a quarantine of
rejected orders, an upserted order fact, three marts, and customer segments
from k-means.  Every step is a DataFrame function, so Catalyst plans the
whole chain; the jobs in :mod:`ordermill.plans` compose them over a folder of
input tables.
"""

__version__ = "0.1.0"
