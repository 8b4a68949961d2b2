"""Parse and serialise label and score lists stored as JSON arrays or flat ``a, b`` strings.

``from_json`` accepts single quotes, trailing text and elements of the wrong type. These parsers validate the
syntax first, so a malformed list is reported instead of partially parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The flat format's separator and stripped characters, followed by each format's placeholder
# for entries without content.
FLAT_SEPARATOR = ", "
FLAT_STRIP_CHARS = "{}[]\"'"
FLAT_PLACEHOLDER = "(, )"
JSON_PLACEHOLDER = '["", ""]'

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _json_array_pattern(element: str) -> str:
    return rf"\A{_SPACE}\[{_SPACE}(?:{element}{_SPACE}(?:,{_SPACE}{element}{_SPACE})*+)?+\]{_SPACE}\z"


JSON_STRINGS = _json_array_pattern(_STRING)
_JSON_NUMBERS = _json_array_pattern(_NUMBER)
_JSON_SCALARS = _json_array_pattern(f"(?:{_STRING}|{_NUMBER}|true|false|null)")
_FLAT_NUMBERS = rf"\A{_NUMBER}(?:{FLAT_SEPARATOR}{_NUMBER})*+\z"


def to_flat(values: Column) -> Column:
    """Serialise an array as ``a, b``, removing braces, square brackets and quotes even inside the values."""
    return F.translate(
        F.array_join(values.cast("array<string>"), FLAT_SEPARATOR), FLAT_STRIP_CHARS, ""
    )


def is_json_value(text: Column) -> Column:
    """Check whether the text is exactly one JSON value.

    The parser stops after the first value. To detect trailing text, the input is parsed once inside an array and
    once inside an object, since no trailing text is valid in both.
    """
    in_array = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT_JSON
    )
    in_object = F.from_json(
        F.concat(F.lit('[{"value":'), text, F.lit("}]")), "array<string>", _STRICT_JSON
    )
    return in_array.isNotNull() & in_object.isNotNull()


def json_length(text: Column) -> Column:
    """Return the length of a JSON array of any element type, or null if the text is not a valid array."""
    is_array = text.rlike(_JSON_SCALARS) | (
        text.rlike(rf"\A{_SPACE}\[") & is_json_value(text)
    )
    return F.when(is_array, F.json_array_length(text))


def json_strings(text: Column) -> Column:
    """Parse a JSON array of strings, returning null for any other input."""
    # Without escape sequences, a regex can extract the quoted elements four times faster than from_json.
    regex_elements = F.regexp_extract_all(text, F.lit('"([^"]*+)"'))
    elements = F.when(
        text.contains("\\"), F.from_json(text, "array<string>")
    ).otherwise(regex_elements)
    return F.when(text.rlike(JSON_STRINGS), elements)


def json_numbers_by_position(text: Column) -> Column:
    """Parse a JSON array as doubles, replacing non-numeric elements with null. Return null for invalid arrays."""
    elements = F.from_json(F.regexp_replace(text, _STRING, '""'), "array<string>")
    return F.when(text.rlike(_JSON_NUMBERS), F.from_json(text, "array<double>")).when(
        json_length(text).isNotNull(),
        F.transform(elements, lambda element: element.try_cast("double")),
    )


def _is_blank_list(text: Column) -> Column:
    return text.isin("", FLAT_PLACEHOLDER, JSON_PLACEHOLDER)


def typed_labels(text: Column) -> Column:
    """Parse a staged JSON or flat label list. Placeholders become empty arrays; malformed lists become null."""
    return (
        F.when(_is_blank_list(text), F.array())
        .when(text.startswith("["), json_strings(text))
        .otherwise(F.split(text, FLAT_SEPARATOR))
    )


def typed_scores(text: Column) -> Column:
    """Parse a staged JSON or flat score list. Placeholders become empty arrays; malformed lists become null."""
    return (
        F.when(_is_blank_list(text), F.array())
        .when(
            text.startswith("[") & text.rlike(_JSON_NUMBERS),
            F.from_json(text, "array<double>"),
        )
        .when(
            text.rlike(_FLAT_NUMBERS),
            F.split(text, FLAT_SEPARATOR).cast("array<double>"),
        )
    )


def first_score(text: Column) -> Column:
    """Return the first score in a staged JSON or flat list, or null unless every element is numeric."""
    is_numeric_list = text.rlike(_JSON_NUMBERS) | text.rlike(_FLAT_NUMBERS)
    return F.when(
        is_numeric_list, F.regexp_extract(text, _NUMBER, 0).try_cast("double")
    )


def parse_labels(text: Column) -> Column:
    """Return the non-empty labels of a staged JSON or flat list in order, or ``[]`` if it is null or malformed."""
    return F.coalesce(F.array_remove(typed_labels(text), ""), F.array())
