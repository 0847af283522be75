"""eventide: payment event-stream analytics on Spark.

The library ingests payment topics (framed Avro, CSV lines, wide-column
cells), gives them event time, enriches them with interval, as-of and lookup
joins, computes windowed, running and per-event metrics, masks personal data,
and publishes results as append or retract messages.  Every operator is a
function from DataFrames to a DataFrame and runs the same way on a batch
table and, where the operator allows it, on a streaming DataFrame.
"""

__all__ = ["session", "tables"]
