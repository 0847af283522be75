"""The payment jobs: one function per job taking ``(spark, tables_folder)``.

``metrics`` (per-merchant and per-intent aggregates), ``ingest`` (CSV and
Avro topics, contact dimension), ``enrichment`` (as-of, interval and lookup
joins), ``ordering`` (event time and arrival order), ``windowed`` (window
counts), ``changelogs`` (retract changelogs), ``descriptors`` (string
functions), ``privacy`` (masking, quarantine), ``publish`` (message
formats), ``landing`` (exactly-once landing), ``streams`` (stream forms) and
``jobspec`` (configured jobs).  Reference SQL for DuckDB sits beside each
job as a module constant.
"""
