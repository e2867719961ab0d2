"""Strict parsers for the log's string fields. Values that do not match the expected format exactly become null."""

from __future__ import annotations

from collections.abc import Mapping

# The only accepted formats. Spark's casts alone would also allow whitespace, fractions, time zones and missing parts.
_INTEGER = "[+-]?[0-9]+"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = _DATE + " [0-9]{1,2}:[0-9]{2}:[0-9]{2}"

# Matches the rest of a JSON string after its opening quote.
_JSON_STRING_TAIL = r'(?:[^"\\]|\\.)*+"'
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'damage')"


def _strict_cast(text: str, pattern: str, data_type: str) -> str:
    return f"IF({text} RLIKE r'^{pattern}\\z', try_cast({text} AS {data_type}), NULL)"


def integer(text: str) -> str:
    """Parse an optional sign followed by ASCII digits as a 64-bit integer."""
    return _strict_cast(text, _INTEGER, "BIGINT")


def valid_date(text: str) -> str:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _strict_cast(text, _DATE, "DATE")


def parse_timestamp(text: str) -> str:
    """Parse a valid timestamp in ``yyyy-MM-dd H:mm:ss`` format, without a time zone."""
    return _strict_cast(text, _TIME, "TIMESTAMP_NTZ")


def id_list(text: str) -> str:
    """Parse comma-separated integers, dropping invalid items and preserving order and duplicates; null stays null."""
    tokens = f"regexp_extract_all({text}, '(?<![^,]){_INTEGER}(?![^,])', 0)"
    return f"array_compact(try_cast({tokens} AS ARRAY<BIGINT>))"


def text_list(text: str) -> str:
    """Split a string on commas and drop empty items, without trimming; null stays null."""
    return f"array_remove(split({text}, ','), '')"


def join_array(values: str, separator: str = ",") -> str:
    """Join an array into a delimited string."""
    return f"array_join(CAST({values} AS ARRAY<STRING>), '{separator}')"


def clean_keyword(text: str) -> str:
    """Lowercase a keyword and trim and collapse its whitespace; null if the result is empty."""
    return f"nullif(trim(regexp_replace(lower({text}), r'[ \\t\\r\\n]+', ' ')), '')"


def parse_json_object(text: str, fields: Mapping[str, str]) -> str:
    """Parse ``text`` into a struct of case-sensitive ``fields`` (name to type); null unless it is exactly one object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the input is wrapped in an
    envelope that ends with its checksum, which the parser only reaches after consuming the entire input.
    """
    fields_ddl = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in fields.items()
    )
    envelope = f"""concat('{{"body":[', {text}, '],"seal":', CAST(xxhash64({text}) AS STRING), '}}')"""
    parsed = f"from_json({envelope}, 'body ARRAY<STRUCT<{fields_ddl}>>, seal BIGINT, damage STRING', {_STRICT_JSON_OPTIONS})"
    is_valid = f"opened.damage IS NULL AND opened.seal = xxhash64({text}) AND size(opened.body) = 1"
    return (
        f"transform(array({parsed}), opened -> IF({is_valid}, opened.body[0], NULL))[0]"
    )


def quote_json_values(text: str, depth: int) -> str:
    """Quote every non-null, non-string JSON value at nesting level ``depth`` to preserve its original text.

    ``from_json`` would otherwise reformat values it reads as strings, e.g. ``1.50`` as ``1.5``. This is slow and masks
    syntax errors inside those values, so use it only on the few rows that need it and are known to be valid.
    """
    tokens = (
        rf"""regexp_extract_all({text}, r'"{_JSON_STRING_TAIL}|[\w.+-]++|\s++|.', 0)"""
    )
    escaped = (
        "left(substr(to_json(array(token)), 3), length(to_json(array(token))) - 4)"
    )
    depth_delta = "CASE WHEN token IN ('[', '{') THEN 1 WHEN token IN (']', '}') THEN -1 ELSE 0 END"
    output_token = rf"""CASE
        WHEN done.level > {depth} THEN concat({escaped}, IF(done.level + {depth_delta} = {depth}, '"', ''))
        WHEN done.level = {depth} AND {depth_delta} = 1 THEN concat('"', token)
        WHEN done.level = {depth} AND token RLIKE '^[-0-9tf]' THEN concat('"', token, '"')
        ELSE token END"""
    merge_expr = f"(done, token) -> struct(concat(done.json, {output_token}) AS json, done.level + {depth_delta} AS level)"
    return f"aggregate({tokens}, struct('' AS json, 0 AS level), {merge_expr}).json"


def pad_json_strings(text: str) -> str:
    """Prefix the value of every JSON string field with a space so that it cannot be mistaken for an array."""
    prefix_pattern = rf'(?:"{_JSON_STRING_TAIL}|[^":]|:(?!\s*+"))*+:\s*+"'
    return rf"regexp_replace({text}, r'\G({prefix_pattern})({_JSON_STRING_TAIL})', '$1 $2')"
