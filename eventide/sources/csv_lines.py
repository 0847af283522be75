"""CSV line topics: one delimited line per message.

Fields and types are declared as two parallel lists, as in a job spec.  A
line is split as CSV (double quotes enclose fields that hold the delimiter,
``""`` inside quotes is a quote, no trimming, empty fields are null).  A null
line or one with the wrong number of fields is dropped; a field that does not
parse as its type becomes null and the row stays.  Everything is a native
expression, so parsing runs in the JVM and the drop flag can be counted in
the same pass.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.sources.topics import MESSAGE_ID

TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

SUPPORTED_TYPES = ("STRING", "LONG", "INT", "SQL_TIMESTAMP", "DOUBLE", "BOOLEAN")


def field_regex(delimiter: str = ",") -> str:
    """A regex whose group 1 matches each field of a CSV line in turn, given a delimiter before the line.

    Every match takes a delimiter, so none is empty and no field is skipped;
    quoted runs are possessive, so long fields need no stack.
    """
    d = re.escape(delimiter[0])
    return f'{d}("(?:[^"]++|"")*+"?|[^{d}]*+)'


def csv_fields(line: Column, delimiter: str = ",") -> Column:
    """The raw fields of a line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(delimiter[0]), line), F.lit(field_regex(delimiter)), 1)


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and undouble inner quotes; empty becomes null."""
    inner = F.when(field.startswith('"'),
                   F.regexp_replace(F.regexp_replace(field, r'^"|"\z', ""), '""', '"')).otherwise(field)
    return F.when(inner != "", inner)


def typed(text: Column, type_name: str) -> Column:
    t = type_name.upper()
    if t == "STRING":
        return text
    if t == "LONG":
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    if t == "INT":
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
    if t == "SQL_TIMESTAMP":
        return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp"))
    if t == "DOUBLE":
        return text.try_cast("double")
    if t == "BOOLEAN":
        return text.try_cast("boolean")
    raise ValueError(f"unsupported CSV field type {type_name!r}; use one of {SUPPORTED_TYPES}")


def parse_lines(df: DataFrame, fields: list[str], types: list[str], delimiter: str = ",",
                line_col: str = "line", keep: list[str] | None = None,
                with_status: bool = False) -> DataFrame:
    """Parse a line topic into typed columns.

    ``keep`` lists input columns carried through (message id by default).
    With ``with_status`` every message is returned with a boolean ``_kept``
    and the parsed fields, so one pass can both count drops and feed the
    kept rows on; otherwise dropped lines are filtered out.
    """
    if len(fields) != len(types):
        raise ValueError("fields and types must have the same length")
    for t in types:
        typed(F.lit(""), t)  # validates the declared type names up front
    keep = list(MESSAGE_ID) if keep is None else keep
    raw = csv_fields(F.col(line_col), delimiter)
    parsed = df.select(*keep, F.col(line_col).alias("_line"), raw.alias("_f"))
    ok = F.col("_line").isNotNull() & (F.size("_f") == len(fields))
    out = parsed.select(
        *keep, ok.alias("_kept"), "_line",
        *[typed(unquote(F.try_element_at(F.col("_f"), F.lit(i + 1))), t).alias(name)
          for i, (name, t) in enumerate(zip(fields, types))])
    if with_status:
        return out
    return out.filter("_kept").drop("_kept", "_line")


def replace_rowtime(parsed: DataFrame, rowtime: str, out: str = "ti",
                    delay: str | None = None) -> DataFrame:
    """Move the field named like ``rowtime`` (case-insensitive) to the end as ``out``.

    With ``delay`` the column is also the event-time column of a watermark.
    """
    match = [c for c in parsed.columns if c.lower() == rowtime.lower()]
    if not match:
        raise ValueError(f"no field named like {rowtime!r}")
    rest = [F.col(f"`{c}`") for c in parsed.columns if c != match[0]]
    res = parsed.select(*rest, F.col(f"`{match[0]}`").cast("timestamp").alias(out))
    if delay:
        res = res.withWatermark(out, delay)
    return res


RATE_FIELDS = ["timestamp_utc_full", "rate_source", "from", "currency", "mid", "inverse"]
RATE_TYPES = ["SQL_TIMESTAMP", "STRING", "STRING", "STRING", "STRING", "STRING"]
VERSION_FIELDS = ["id", "name", "ctime"]
VERSION_TYPES = ["STRING", "STRING", "LONG"]
