"""saleslake: retail-sales analytics on Apache Spark.

Raw CSV transactions are cleaned into a typed, deduplicated, day-partitioned
Parquet processed zone (in batch, incrementally or as a stream), the catalog is
kept in step with the files, and sales, customer and demographic questions are
answered through ready-made reports or ad-hoc SQL.  Stakeholder requests are
turned into an outbox of rendered reports from recorded (or caller-supplied)
language-model completions.

Every operator is a DataFrame-in, DataFrame-out function built from Spark's
own DataFrame, SQL and Structured Streaming APIs.
"""

__all__ = ["schema", "session"]
