"""Masking of fields tagged as personal data.

A field whose metadata carries ``pii: hash`` is replaced, wherever it sits
(nested records, arrays of records, map values), by a mask of its value.
The schema is walked once on the driver and turned into one ``select`` of
``withField`` / ``transform`` / ``transform_values`` expressions, so masking
runs in the JVM and works on streams.  Null stays null; a tag on a field
that is not a string is an error.

Two masks are offered: the 32-bit string hash as decimal text (compatible
with existing consumers, but easy to reverse by guessing) and a salted
SHA-256 digest.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.javastr import java_hash
from eventide.tables import PII_KEY

Mask = Callable[[Column], Column]


def hash_mask(s: Column) -> Column:
    """Decimal text of the 32-bit string hash; null stays null."""
    return java_hash(s, 1).cast("string")


def salted_sha256_mask(salt: str | Column) -> Mask:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``salt`` followed by the value.

    A salt given as text stands in the plan; give a column to keep it out.
    """
    salt = F.lit(salt) if isinstance(salt, str) else salt

    def mask(s: Column) -> Column:
        return F.when(s.isNotNull(), F.sha2(F.concat(salt, s), 256))
    return mask


def tagged_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """Dotted paths of tagged fields (``[]`` marks array elements, ``{}`` map values)."""
    out = []
    if isinstance(schema, T.StructType):
        for f in schema.fields:
            p = f"{prefix}{f.name}"
            if f.metadata.get(PII_KEY):
                out.append(p)
            out += tagged_paths(f.dataType, p + ".")
    elif isinstance(schema, T.ArrayType):
        out += tagged_paths(schema.elementType, prefix.rstrip(".") + "[].")
    elif isinstance(schema, T.MapType):
        out += tagged_paths(schema.valueType, prefix.rstrip(".") + "{}.")
    return out


def tag_fields(schema: T.StructType, paths: list[str]) -> T.StructType:
    """The schema with tags on the fields at dotted ``paths``, written as by ``tagged_paths``; all must exist."""
    wanted = set(paths)

    def walk(dtype: T.DataType, prefix: str) -> T.DataType:
        if isinstance(dtype, T.ArrayType):
            return T.ArrayType(walk(dtype.elementType, prefix + "[]"), dtype.containsNull)
        if isinstance(dtype, T.MapType):
            return T.MapType(dtype.keyType, walk(dtype.valueType, prefix + "{}"), dtype.valueContainsNull)
        if not isinstance(dtype, T.StructType):
            return dtype
        fields = []
        for f in dtype.fields:
            path = f"{prefix}.{f.name}".lstrip(".")
            tags = {PII_KEY: "hash"} if path in wanted else {}
            wanted.discard(path)
            fields.append(T.StructField(f.name, walk(f.dataType, path), f.nullable, tags))
        return T.StructType(fields)

    tagged = walk(schema, "")
    if wanted:
        raise ValueError(f"no field {', '.join(sorted(wanted))} to mask")
    return tagged


def _masked(c: Column, dtype: T.DataType, mask: Mask, path: str) -> Column | None:
    """The masked form of ``c``, or None when nothing inside it is tagged."""
    if isinstance(dtype, T.StructType):
        changes = []
        for f in dtype.fields:
            sub = c.getField(f.name)
            if f.metadata.get(PII_KEY):
                if not isinstance(f.dataType, T.StringType):
                    raise ValueError(f"field {path}{f.name} is tagged {f.metadata[PII_KEY]!r} "
                                     f"but is {f.dataType.simpleString()}, not a string")
                changes.append((f.name, mask(sub)))
            else:
                inner = _masked(sub, f.dataType, mask, f"{path}{f.name}.")
                if inner is not None:
                    changes.append((f.name, inner))
        if not changes:
            return None
        out = c
        for name, e in changes:
            out = out.withField(name, e)
        return F.when(c.isNotNull(), out)
    if isinstance(dtype, T.ArrayType):
        probe = _masked(F.lit(None).cast(dtype.elementType), dtype.elementType, mask, path)
        if probe is None:
            return None
        return F.transform(c, lambda x: _masked(x, dtype.elementType, mask, path))
    if isinstance(dtype, T.MapType):
        probe = _masked(F.lit(None).cast(dtype.valueType), dtype.valueType, mask, path)
        if probe is None:
            return None
        return F.transform_values(c, lambda k, v: _masked(v, dtype.valueType, mask, path))
    return None


def mask_pii(df: DataFrame, schema: T.StructType | None = None, mask: Mask = hash_mask) -> DataFrame:
    """Mask every tagged string field of ``df``; the schema stays the same.

    ``schema`` supplies the tags (default: the DataFrame's own field
    metadata); field names and types must match the DataFrame.
    """
    schema = schema or df.schema
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if f.metadata.get(PII_KEY):
            if not isinstance(f.dataType, T.StringType):
                raise ValueError(f"field {f.name} is tagged but is {f.dataType.simpleString()}")
            cols.append(mask(c).alias(f.name, metadata=f.metadata))
            continue
        m = _masked(c, f.dataType, mask, f"{f.name}.")
        cols.append(c if m is None else m.alias(f.name, metadata=f.metadata))
    return df.select(*cols)
