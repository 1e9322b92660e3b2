"""Status messages arriving as JSON text, one object per row.

``parse_status`` applies one fixed schema with ``from_json`` (no inference),
keeps unparseable values aside in ``corrupt`` and marks real statuses: JSON
objects with an integer ``id`` and a string ``text``. ``distinct_statuses``
keeps each status id once, at its earliest arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _object(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


_LONG, _TEXT = T.LongType(), T.StringType()
# The fields the jobs use. A field of another type than stated is null alone.
STATUS_SCHEMA = _object(
    id=_LONG, text=_TEXT, created_at=_TEXT, source=_TEXT, lang=_TEXT, user=_object(id=_LONG, screen_name=_TEXT),
    in_reply_to_status_id=_LONG, in_reply_to_user_id=_LONG, retweeted_status=_object(id=_LONG, user=_object(id=_LONG)),
    place=_object(country_code=_TEXT, full_name=_TEXT),
    entities=_object(hashtags=T.ArrayType(_object(text=_TEXT)), urls=T.ArrayType(_object(url=_TEXT, expanded_url=_TEXT)),
                     user_mentions=T.ArrayType(_object(id=_LONG))),
    delete=_object(status=_object(id=_LONG)))

# The message is read as the first field of an object; the second field is only met if the message is one whole JSON value.
_MESSAGE_SCHEMA = _object(message=STATUS_SCHEMA, whole__=T.BooleanType(), corrupt__=_TEXT)

# Parsing turns a number, object or list into text where text is wanted. A value in which a text field may hold one, or that
# spells letters as escapes, so that field names are not plain, is read again with its types.
MISTYPED_TEXT = (r'"(text|created_at|source|lang|screen_name|country_code|full_name|url|expanded_url)"\s*:\s*[^"\sn]'
                 r'|\\u00[4-7]')


def _typed(value: Column, kind: T.DataType) -> Column:
    """A variant as ``kind``; each part of another JSON type is null, nothing is converted."""
    found = F.schema_of_variant(value)
    if isinstance(kind, T.StructType):
        fields = [_typed(F.try_variant_get(value, f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in kind]
        return F.when(found.startswith("OBJECT"), F.struct(*fields))
    if isinstance(kind, T.ArrayType):
        return F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda x: _typed(x, kind.elementType))
    return F.when(found == kind.simpleString().upper(), F.try_variant_get(value, "$", kind.simpleString()))


# ISO-8601 date-time with a zone, e.g. 2026-03-02T01:59:32.958Z.
ISO_8601_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})\z"


def iso_timestamp(c: Column) -> Column:
    """Parse ISO-8601 UTC text to a timestamp; anything else gives null."""
    return F.when(c.rlike(ISO_8601_PATTERN), c.try_cast("timestamp"))


def parse_status(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add a parsed ``s`` struct, a ``corrupt`` column and an ``is_status`` flag.

    ``corrupt`` holds the raw value when it is null or not exactly one JSON
    object. Of a repeated field the last value counts.
    """
    value = F.col(value_col)
    wrapped = F.concat(F.lit('{"message":'), value, F.lit(',"whole__":true}'))
    parsed = F.from_json(wrapped, _MESSAGE_SCHEMA, {"columnNameOfCorruptRecord": "corrupt__", "allowSingleQuotes": "false"})
    # The parse is produced by a one-element generator: a filter on parsed
    # fields then stays above it instead of being pushed down with the
    # parse inlined into every reference, so each value is parsed once.
    out = df.select("*", F.explode(F.array(parsed)).alias("_read"))
    good = F.coalesce(value.rlike(r"\A\s*\{") & F.col("_read.whole__"), F.lit(False))
    again = F.element_at(F.transform(F.array(F.try_parse_json(value)), lambda v: _typed(v, STATUS_SCHEMA)), 1)
    message = F.when(value.rlike(MISTYPED_TEXT), F.coalesce(again, F.col("_read.message"))).otherwise(F.col("_read.message"))
    # A corrupt value keeps no partially parsed fields.
    out = out.select(*df.columns, good.alias("_good"), F.explode(F.array(F.when(good, message))).alias("s"))
    return (out
            .withColumn("corrupt", F.when(~F.col("_good"), value))
            .withColumn("text", F.col("s.text"))
            .withColumn("status_id", F.col("s.id"))
            .withColumn("is_status", F.col("status_id").isNotNull() & F.col("text").isNotNull())
            .drop("_good"))


def status_records(feed: DataFrame) -> DataFrame:
    """Valid statuses, one row per arrival, with the fields the jobs use."""
    p = parse_status(feed).where("is_status")
    return p.select(
        "partition", "offset", "received_at", "value", "status_id", "text",
        F.col("s.user.id").alias("user_id"),
        F.col("s.user.screen_name").alias("screen_name"),
        iso_timestamp(F.col("s.created_at")).alias("created_at"),
        F.col("s.source").alias("source"),
        F.col("s.in_reply_to_status_id").alias("reply_to_status_id"),
        F.col("s.in_reply_to_user_id").alias("reply_to_user_id"),
        F.col("s.retweeted_status").alias("retweeted_status"),
        F.col("s.place").alias("place"),
        F.col("s.entities").alias("entities"),
    )


def earliest_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Keep one row per ``key``: the smallest by ``order_cols``.

    A single aggregate over a struct, so partial aggregation runs before the
    shuffle and a key with many copies never gathers them in one place.
    """
    others = [c for c in df.columns if c != key]
    ordered = order_cols + [c for c in others if c not in order_cols]
    return (df.groupBy(key)
            .agg(F.min(F.struct(*[F.col(c) for c in ordered])).alias("_first"))
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in ordered]))


def distinct_statuses(feed: DataFrame, *fields: str | Column) -> DataFrame:
    """Each valid status once, at its earliest arrival by (received_at, partition, offset).

    With ``fields``, the result holds these, the id and the arrival. Only they
    are shuffled, which matters as a whole message is many times as long.
    """
    order, records = ["received_at", "partition", "offset"], status_records(feed)
    if fields:
        records = records.select("status_id", *order, *fields)
    return earliest_per_key(records, "status_id", order)
