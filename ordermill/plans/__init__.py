"""Jobs over a folder of shop tables.

Every function here takes ``(spark, tables)`` first, where ``tables`` is a
folder of parquet tables or a :class:`~ordermill.sources.feeds.ShopTables`,
followed by keyword parameters with sensible defaults (the run date defaults
to the latest delivered orders file).  Each returns a DataFrame; jobs that
publish tables live in :mod:`ordermill.plans.jobs`.
"""
