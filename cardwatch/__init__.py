"""cardwatch: a PySpark warehouse loader and card-fraud detector.

The library loads daily bank feeds (a transactions file, a full terminals
snapshot and a cumulative passport blacklist, plus full extracts of clients,
accounts and cards) into fact and dimension tables, joins them into a
transaction mart and reports operations made with an expired or blacklisted
passport, on an expired account, from a different city, or as amount probing.

Every transformation is a DataFrame function, so the same logic runs as a
batch job, inside the daily warehouse load, or from a Structured Streaming
file feed.
"""

__version__ = "0.1.0"
