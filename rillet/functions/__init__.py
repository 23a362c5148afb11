"""Column expressions used by the operators: keys, codecs, dates, text and clocks."""

from rillet.functions.clock import as_timestamp, now_literal, shift_seconds
from rillet.functions.codec import (field_absent, field_flag, field_is_fraction, field_is_json_string,
                                    field_json_null, field_text, field_text_list, field_variant,
                                    field_whole_number, is_object, object_record, parse_json_text,
                                    record_array, to_json_bytes, to_json_text, utf8_text, variant_json)
from rillet.functions.dates import normalize_release_date, padded_release_date, release_date_precision
from rillet.functions.keys import key_from_path, key_from_uri, object_location, playlist_first_url
from rillet.functions.text import lists_as_flat_text, lists_as_json_text, summary_text

__all__ = [
    "as_timestamp", "now_literal", "shift_seconds",
    "field_absent", "field_flag", "field_is_fraction", "field_is_json_string", "field_json_null",
    "field_text", "field_text_list", "field_variant", "field_whole_number", "is_object",
    "object_record", "parse_json_text",
    "record_array", "to_json_bytes", "to_json_text", "utf8_text", "variant_json",
    "normalize_release_date", "padded_release_date", "release_date_precision",
    "key_from_path", "key_from_uri", "object_location", "playlist_first_url",
    "lists_as_flat_text", "lists_as_json_text", "summary_text",
]
