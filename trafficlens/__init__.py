"""Access-log analytics on Apache Spark.

Raw web server lines become a typed, city-enriched access table partitioned
by day; daily video reports are computed from it and published so that
rerunning a day replaces it. Around that pipeline sit the table utilities a
data team needs: text, CSV, JSON, Parquet, catalog and JDBC sources, schema
inference and merging, filters, joins, aggregations, rankings, sketches and
Structured Streaming versions of the ingest and report jobs.

Every job is a chain of DataFrame operations so that Catalyst can prune
columns, push filters into the scan and plan shuffles; Python runs inside
tasks only where no built-in expression can state the rule.
"""

__version__ = "0.1.0"
