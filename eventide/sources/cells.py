"""Wide-column cell stores as dimension tables.

The contact store holds one row per cell version ``(row_key, family,
qualifier, value, version_ts)``.  A dimension row is built per row key from
the latest version of each cell in one family, picking the greatest
qualifier that starts with a given prefix.  Both steps are hash aggregates
with ``max_by``, partially applied before their shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_cells(cells: DataFrame) -> DataFrame:
    """The latest version of each cell: greatest ``version_ts``, ties to the greater value bytes."""
    return (cells.groupBy("row_key", "family", "qualifier")
            .agg(F.max_by("value", F.struct("version_ts", "value")).alias("value")))


def wide_column_dimension(cells: DataFrame, family: str = "p", key_prefix: str = "t_",
                          columns: dict[str, str] | None = None, key_name: str = "phone",
                          keep_row_key: bool = False) -> DataFrame:
    """One row per row key with at least one cell in ``family``.

    ``columns`` maps an output column to a qualifier prefix (case-sensitive);
    its value is the UTF-8 text of the greatest matching qualifier (byte
    order), null when none matches.  The key is returned without
    ``key_prefix`` (and, with ``keep_row_key``, also as the store's
    ``row_key``); row keys that lack the prefix are ignored.
    """
    columns = columns or {"mid": "merchant", "mail": "m_"}
    fam = (cells.filter((F.col("family") == family) & F.col("row_key").startswith(key_prefix))
           .select("row_key", "family", "qualifier", "value", "version_ts"))
    latest = latest_cells(fam)
    # Qualifiers compare in byte order; binary comparison gives exactly that.
    qual = F.col("qualifier").cast("binary")
    aggs = [F.max_by(F.col("value"), F.when(F.col("qualifier").startswith(p), qual)).alias(out)
            for out, p in columns.items()]
    dim = latest.groupBy("row_key").agg(*aggs)
    extra = [F.col("row_key")] if keep_row_key else []
    return dim.select(*extra, F.expr(f"substring(row_key, {len(key_prefix) + 1})").alias(key_name),
                      *[F.decode(F.col(c), "UTF-8").alias(c) for c in columns])
