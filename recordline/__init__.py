"""recordline: a Spark engine for streams of typed JSON person records.

It routes and publishes records to topics, decodes and validates payloads,
archives them per subscriber as JSON Lines, CSV and SQL scripts, and keeps
live grouped counts and ranked averages, with DataFrame operations and
Structured Streaming over Kafka or Parquet files.
"""

__version__ = "0.1.0"
