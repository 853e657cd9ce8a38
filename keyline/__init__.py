"""keyline: order-sensitive, per-key event processing on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``keyline.operators``),
column functions (``keyline.functions``), feed readers and sinks (``keyline.sources``),
streaming processors (``keyline.streaming``) and ready-made jobs over the platform's
feeds (``keyline.plans``).  Every operator takes explicit key and order columns, so a
replay gives the same answer however the rows were partitioned or batched.
"""

__all__ = ["operators", "functions", "sources", "plans", "streaming"]
