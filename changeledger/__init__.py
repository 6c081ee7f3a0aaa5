"""changeledger: change data capture, slowly changing dimensions and data quality on Spark.

The package turns feeds of insert, update and delete events (late, repeated and
out of order) into current-state (type 1) and full-history (type 2) dimension
tables, publishes them through bronze, silver and gold layers, and audits every
layer against declarative rule sets.  Everything is expressed with Spark's
DataFrame, SQL and Structured Streaming APIs, so the same code runs on a laptop
and on a large cluster.
"""

__version__ = "0.1.0"
