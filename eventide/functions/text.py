"""Row-to-message text: comma rows and JSON envelopes.

Sinks publish a row either as comma-joined text (``m1,null``) or as a JSON
envelope that carries a schema header.  Both are plain column expressions,
so serialising a row costs no Python.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_text(c: Column | str) -> Column:
    """A field as message text: strings as they are, numbers in decimal, null as ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def row_text(cols: list[Column | str]) -> Column:
    """Comma-joined, unquoted row text; bare ``concat_ws`` would skip nulls."""
    return F.concat_ws(",", *[field_text(c) for c in cols])


def retract_text(flag: Column | str, cols: list[Column | str]) -> Column:
    """Row text preceded by ``true,`` for an add or ``false,`` for a withdrawal."""
    return F.concat(F.when(_col(flag), F.lit("true,")).otherwise(F.lit("false,")), row_text(cols))


def envelope_schema(names: list[str], retract_flag: bool = False) -> str:
    """The constant schema header of a JSON envelope, built once per plan."""
    fields = []
    if retract_flag:
        fields.append('{"type":"string","optional":false,"field":"retractFlag"}')
    for n in names:
        fields.append('{"type":"string","field":%s,"optional":true}' % json.dumps(n, ensure_ascii=False))
    return '{"type":"struct","fields":[%s],"optional":false,"name":"json-schema"}' % ",".join(fields)


def json_envelope(named_texts: list[tuple[str, Column]], retract_flag: Column | None = None) -> Column:
    """``{"schema":…,"payload":…}`` with every payload value a JSON string.

    ``named_texts`` pairs each field name with its text column; a null text
    is written as the string ``"null"``.  With ``retract_flag`` a leading
    required ``retractFlag`` field holds ``"true"`` for an add.
    """
    parts = []
    if retract_flag is not None:
        parts.append(F.when(retract_flag, F.lit("true")).otherwise(F.lit("false")).alias("retractFlag"))
    parts += [F.coalesce(c.cast("string"), F.lit("null")).alias(n) for n, c in named_texts]
    header = envelope_schema([n for n, _ in named_texts], retract_flag is not None)
    return F.concat(F.lit('{"schema":' + header + ',"payload":'), F.to_json(F.struct(*parts)), F.lit("}"))
