"""JSON and UTF-8 codecs as column expressions.

Decoding is strict: invalid UTF-8, invalid JSON or a value of the wrong shape
fails the job instead of dropping the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.keys import _col

_WRITE_NULLS = {"ignoreNullFields": "false"}


def to_json_text(value) -> Column:
    """Compact JSON text of a struct, array or map, writing null fields as null."""
    return F.to_json(_col(value), _WRITE_NULLS)


def to_json_bytes(value) -> Column:
    """UTF-8 bytes of :func:`to_json_text`."""
    return F.encode(to_json_text(value), "UTF-8")


def utf8_text(value) -> Column:
    """Decode bytes as UTF-8, failing on malformed input."""
    return F.decode(_col(value), "UTF-8")


def parse_json_text(text) -> Column:
    """Parse JSON text into a VARIANT, failing on malformed input."""
    return F.parse_json(_col(text))


def record_array(value_bytes) -> Column:
    """A message value (UTF-8 JSON array of objects) as ``array<variant>``; anything else fails."""
    records = F.variant_get(parse_json_text(utf8_text(value_bytes)), "$", "array<variant>")
    invalid = F.raise_error(F.lit("a message value is not an array of objects")).cast("array<variant>")
    return F.when(_col(value_bytes).isNull() | F.forall(records, is_object), records).otherwise(invalid)


def is_object(v) -> Column:
    """Whether a VARIANT is a JSON object."""
    return F.coalesce(F.schema_of_variant(_col(v)).startswith("OBJECT"), F.lit(False))


def object_record(text) -> Column:
    """Parse JSON text holding one object into a VARIANT; anything else fails."""
    value = parse_json_text(text)
    invalid = F.raise_error(F.lit("a stored body is not a JSON object")).cast("variant")
    return F.when(_col(text).isNull() | is_object(value), value).otherwise(invalid)


def variant_json(v) -> Column:
    """Compact JSON text of a VARIANT (all fields kept, non-ASCII unescaped)."""
    return F.to_json(_col(v))


def field_variant(v, name: str) -> Column:
    """The VARIANT of one field; SQL NULL when the field is absent."""
    return F.variant_get(_col(v), f"$.{name}", "variant")


def field_absent(v, name: str) -> Column:
    return field_variant(v, name).isNull()


def field_json_null(v, name: str) -> Column:
    return F.coalesce(F.is_variant_null(field_variant(v, name)), F.lit(False))


def field_text(v, name: str) -> Column:
    """A field as text: JSON strings as they are, other scalars as their JSON text."""
    return F.variant_get(_col(v), f"$.{name}", "string")


def field_whole_number(v, name: str) -> Column:
    """A JSON number or numeric string rounded half away from zero to a bigint.

    Absent or null gives NULL; true, false and any other text fail the job.
    """
    text = F.variant_get(_col(v), f"$.{name}", "string")
    number = F.variant_get(_col(v), f"$.{name}", "decimal(38,0)").cast("bigint")
    invalid = F.raise_error(F.concat(F.lit(f"invalid number in field {name}: "), text)).cast("bigint")
    return F.when(text.isin("true", "false"), invalid).otherwise(number)


def field_flag(v, name: str) -> Column:
    """JSON true/false or the strings 'true'/'false' in any case; anything else fails."""
    text = F.lower(F.variant_get(_col(v), f"$.{name}", "string"))
    return (F.when(text.isNull(), F.lit(None).cast("boolean"))
            .when(text == "true", F.lit(True))
            .when(text == "false", F.lit(False))
            .otherwise(F.raise_error(F.concat(F.lit(f"invalid boolean in field {name}: "), text)).cast("boolean")))


def field_text_list(v, name: str) -> Column:
    """A JSON list field as ``array<string>``, elements as text, nulls kept."""
    return F.variant_get(_col(v), f"$.{name}", "array<string>")


def field_is_json_string(v, name: str) -> Column:
    return F.coalesce(F.schema_of_variant(field_variant(v, name)) == "STRING", F.lit(False))


def field_is_fraction(v, name: str) -> Column:
    """True when a field is a JSON number with a non-zero fractional part."""
    typ = F.schema_of_variant(field_variant(v, name))
    num = F.try_variant_get(_col(v), f"$.{name}", "decimal(38,10)")
    is_number = typ.startswith("DECIMAL") | typ.isin("DOUBLE", "FLOAT")
    return F.coalesce(is_number & (num != F.floor(num)), F.lit(False))
