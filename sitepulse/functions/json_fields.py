"""Lenient-but-exact JSON decoding and compact JSON encoding as column expressions.

Decoding reads every field of a message as text first (``from_json`` keeps a
number's text when the schema asks for a string), then converts each text with
a strict rule for its type. That accepts numbers sent as quoted strings while
still flagging values that are not valid for the field, all inside the JVM in
one pass over the payload.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.schemas import Field

CORRUPT = "_corrupt_record"
# Milliseconds since 1970 that a timestamp can hold, less two days for the windows around it.
MOST_EPOCH_MS = 2**63 // 1000 - 2 * 86_400_000


_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    # Accept only standard JSON.
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def text_schema(fields: Sequence[Field]) -> T.StructType:
    """Schema that reads every field as text, plus the corrupt-record column."""
    return T.StructType(
        [T.StructField(f.json_name, T.StringType()) for f in fields]
        + [T.StructField(CORRUPT, T.StringType())]
    )


def parse_object(payload: Column, fields: Sequence[Field]) -> Column:
    """Parse a payload into a struct of field texts; a payload that is not one whole object is kept as corrupt.

    The payload is read as the first of two elements of an array. The second
    holds a hash of the payload, so text after the object shows as a wrong
    number of elements or a missing hash.
    """
    end = F.xxhash64(payload).cast("string")
    names = [f.json_name for f in fields]
    pair = F.from_json(F.concat(F.lit("["), payload, F.lit(',{"_end":"'), end, F.lit('"}]')),
                       T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in [*names, "_end"]])),
                       _PARSE_OPTIONS)

    def whole(pair: Column) -> Column:
        return payload.rlike(r"\}\s*$") & (F.size(pair) == 2) & F.get(pair, F.lit(0)).isNotNull() & (F.get(pair, F.lit(1))["_end"] == end)

    def texts(pair: Column) -> Column:
        return F.struct(*[F.get(pair, F.lit(0))[n].alias(n) for n in names], F.lit(None).cast("string").alias(CORRUPT))

    # The check is a filter, so it runs once for a payload and not once for each field.
    found = F.transform(F.filter(F.array(pair), whole), texts)
    return F.coalesce(F.get(found, F.lit(0)),
                      F.struct(*[F.lit(None).cast("string").alias(n) for n in names], payload.alias(CORRUPT)))


def text_column(field: Field) -> str:
    return f"_t_{field.json_name}"


def with_field_texts(df: DataFrame, fields: Sequence[Field], payload: str = "payload") -> DataFrame:
    """Add one text column per field plus the corrupt-record column.

    The payload is parsed inside a generator over a one-element array: the
    optimizer cannot copy a generator's expression into the filters and
    projections above it, so each payload is parsed exactly once.
    """
    parsed = df.select(*df.columns, F.inline(F.array(parse_object(F.col(payload), fields))))
    return parsed.select(*df.columns,
                         *[F.col(f"`{f.json_name}`").alias(text_column(f)) for f in fields],
                         F.col(CORRUPT))


def with_any_case_texts(df: DataFrame, fields: Sequence[Field], payload: str = "payload") -> DataFrame:
    """Like ``with_field_texts`` for payloads that are whole objects, with field names in any ASCII letter case.

    A value under the exact name comes first. ``ambiguous`` tells whether a field
    has no such value but several under other spellings.
    """
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    values = F.map_entries(F.from_json(payload, T.MapType(T.StringType(), T.StringType()), _PARSE_OPTIONS))
    parsed = df.select(*df.columns, F.inline(F.array(F.struct(values.alias("_values")))))

    def under(name: str, exact: bool) -> Column:
        def fits(entry: Column) -> Column:
            key = entry["key"]
            same = key == name if exact else (F.translate(key, capitals, small) == name.lower()) & (key != name)
            return same & entry["value"].isNotNull()
        return F.filter("_values", fits)

    texts, ambiguous = [], F.lit(False)
    for f in fields:
        exact, others = under(f.json_name, True), under(f.json_name, False)
        texts.append(F.coalesce(F.get(exact, F.size(exact) - 1)["value"], F.get(others, F.lit(0))["value"])
                     .alias(text_column(f)))
        ambiguous = ambiguous | ((F.size(exact) == 0) & (F.size(others) > 1))
    return parsed.select(*df.columns, *texts, F.lit(None).cast("string").alias(CORRUPT), ambiguous.alias("ambiguous"))


def is_json_object(payload: Column) -> Column:
    """True when the payload is one complete JSON object and nothing else.

    ``parse_object`` flags broken text, other roots and text after the object
    through the corrupt column.
    """
    return payload.isNotNull() & F.col(CORRUPT).isNull()


WHOLE_NUMBER = r"^-?[0-9]+\z"
DECIMAL_NUMBER = r"^[0-9.-](.*[0-9.])?\z"


def convert_text(text: Column, sql_type: str) -> Column:
    """Convert a field's text to its type; null when absent or not a valid value.

    Integers must be decimal digits with an optional leading minus; decimals
    may add a fraction and an exponent. The cast does the parsing; the patterns
    reject what the cast alone would also accept (padding, a plus sign, type
    suffixes, NaN, Infinity, hex forms).
    """
    if sql_type in ("bigint", "int"):
        return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(sql_type))
    if sql_type == "epoch_ms":
        value = convert_text(text, "bigint")
        return F.when(value.between(-MOST_EPOCH_MS, MOST_EPOCH_MS), value)
    if sql_type == "double":
        plain = text.rlike(DECIMAL_NUMBER) & ~text.contains("x") & ~text.contains("X")
        return F.when(plain, text.try_cast("double"))
    if sql_type == "boolean":
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    if sql_type == "string":
        return text
    raise ValueError(f"unsupported field type {sql_type}")


def decoded_fields(fields: Sequence[Field]) -> Column:
    """An array of one struct with the typed fields, named by their column names.

    The conversions run inside ``transform``. As plain columns they would be compiled into one
    method that is too long for the JVM to optimise, which takes several times as long.
    """
    texts = F.array(F.struct(*[text_column(f) for f in fields]))
    return F.transform(texts, lambda text: F.struct(
        *[convert_text(text[text_column(f)], f.sql_type).alias(f.column) for f in fields]))


def plain_decimal(number: Column) -> Column:
    """The text of a double in digits alone, where its usual text has an exponent (1.5E7, 1.0E-4)."""
    text = number.cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(text, "^-|E.*$", ""), r"\.0$|\.", "")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    padded = F.rpad(digits, F.greatest(F.length(digits), exponent + 2), F.lit("0"))
    large = F.concat(F.substring(padded, F.lit(1), exponent + 1), F.lit("."),
                     F.substring(padded, exponent + 2, F.length(padded)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(text.contains("E"), F.concat(sign, F.when(exponent >= 0, large).otherwise(small))).otherwise(text)


def compact_json(pairs: Sequence[tuple[str, Column]], plain: Sequence[str] = ()) -> Column:
    """One JSON object with keys in the given order; null values are left out.

    Strings are written with only quote, backslash and control characters
    escaped; doubles use the shortest text that reads back to the same value,
    those named in ``plain`` without an exponent.
    """
    value = F.to_json(F.struct(*[col.alias(name) for name, col in pairs]))
    for name, col in pairs:
        if name in plain:
            # A quote inside a string is escaped, so this text is found at the key alone.
            key, text = F.lit(f'"{name}":'), col.cast("string")
            value = F.when(text.contains("E"), F.replace(value, F.concat(key, text), F.concat(key, plain_decimal(col)))
                           ).otherwise(value)
    return value
