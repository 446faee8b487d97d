"""JSON message bodies to typed columns and back.

Decoding follows one rule for every record type: the body is read as UTF-8
(bad bytes become U+FFFD) and parsed as one JSON object; anything else gives
all fields null. Field names match exactly. Text fields take any JSON value as
text, double fields take numbers and NaN, integer fields take whole numbers,
booleans take true and false; a missing or mistyped field is null and the
other fields are kept. Unknown fields are ignored.

This is Spark's own `from_json` in permissive mode, one parse per message. The
parser stops after the first value, so the body is read as the only item of an
array with a field after it: bodies with more than one object don't fit. A body
that holds a closing bracket must also fit as a plain field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.schemas import names

_RECORD = "_record"


def message_text(value: Column | str) -> Column:
    """The message body as UTF-8 text, invalid byte sequences replaced."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def decode_column(value: Column | str, record: T.StructType) -> Column:
    """The parsed record as a struct column; null where the body is not one JSON object."""

    def finite(record_column: Column) -> Column:
        fields = []
        for field in record.fields:
            column = record_column[field.name]
            if isinstance(field.dataType, T.DoubleType):  # the parser reads "Infinity", which is no JSON number
                column = F.when(F.abs(column) != float("inf"), column)
            fields.append(column.alias(field.name))
        return F.struct(*fields)

    return parse_object(value, record, finite)


def parse_object(value: Column | str, kind: T.DataType, shape=lambda item: item) -> Column:
    """The body parsed as one JSON object of type `kind` and passed to `shape`; anything else is null."""
    end = T.StructField("end", T.IntegerType())
    frame = T.StructType([T.StructField("body", T.ArrayType(kind)), end])
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

    def parsed(text: Column) -> Column:
        framed = F.from_json(F.concat(F.lit('{"body":['), text, F.lit('],"end":1}')), frame, options)
        # A body with a bracket may close the array itself; as a plain field it then doesn't parse.
        field = F.from_json(F.concat(F.lit('{"body":'), text, F.lit(',"end":1}')), T.StructType([end]), options)
        closed = F.when(F.contains(text, F.lit("]")), F.coalesce(field["end"] == 1, F.lit(False))).otherwise(F.lit(True))
        whole = lambda p: (p["end"] == 1) & (F.size(p["body"]) == 1) & p["body"][0].isNotNull() & closed
        return F.transform(F.array(framed), lambda p: F.when(whole(p), shape(p["body"][0])))[0]

    # Bound by `transform`, the text and the parsed frame are each computed once.
    return F.transform(F.array(message_text(value)), parsed)[0]


def decode(df: DataFrame, record: T.StructType, value: str = "value", keep=()) -> DataFrame:
    """Replaces the message column by the record's typed columns.

    `keep` names columns carried through unchanged in front, such as a message
    id or the raw body for a quarantine.
    """
    parsed = F.struct(*[F.col(k) for k in keep], decode_column(value, record).alias(_RECORD))
    # Expanding the parsed record with `inline` parses each message once: a
    # filter on its fields cannot be pushed below the generator, so the
    # optimizer does not copy the parser into every predicate.
    rows = df.select(F.inline(F.array(parsed)))
    return rows.select(*keep, *[F.col(f"{_RECORD}.{n}").alias(n) for n in names(record)])


def encode_column(record: T.StructType, keep_nulls: bool = False) -> Column:
    """One JSON object per row holding the record's fields in record order.

    Null fields are left out unless `keep_nulls` is set, in which case they are
    written as JSON null.
    """
    fields = [F.col(n) for n in names(record)]
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(F.struct(*fields), options)


def encode(df: DataFrame, record: T.StructType, keep=(), keep_nulls: bool = False) -> DataFrame:
    """The record as a `value` text column, with `keep` columns in front."""
    return df.select(*keep, encode_column(record, keep_nulls).alias("value"))

