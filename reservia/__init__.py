"""reservia: booking-data ETL and analytics as Spark DataFrame jobs.

Layers:

* ``reservia.functions`` - column expressions (strict date parsing, name keys,
  money, exact rounding) that stay inside Spark's generated code.
* ``reservia.sources`` - table readers, the event-document reader and the
  competitor-page extractor.
* ``reservia.operators`` - reusable ``DataFrame -> DataFrame`` building blocks:
  cleaning, entity resolution, lookups, events, audits, reports, profiling.
* ``reservia.plans`` - jobs of the form ``job(spark, data_dir) -> DataFrame``
  that read the tables and chain the operators.
* ``reservia.streaming`` - Structured Streaming versions of the incremental jobs.
* ``reservia.sinks`` - table writes that replace their target in one step.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks", "session"]
