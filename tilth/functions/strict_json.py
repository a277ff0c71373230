"""Strict JSON parsing that rejects malformed input and does not coerce types.

By default, Spark accepts single quotes, ``NaN`` and text after the closing brace, and coerces the
string ``"25"`` to a number. Such a response indicates a service failure and must be surfaced as one.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from tilth.functions import ColumnOrName, as_column

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "end_of_document"


def is_json_object(text: ColumnOrName) -> Column:
    """Check that the text is exactly one well-formed JSON object.

    The text is parsed as the first element of an array, followed by a sentinel containing the text's hash. The parser
    reaches the sentinel only if the syntax is valid, and the hash prevents the input from forging it.
    """
    text_hash = xxhash64(text).cast("string")
    wrapped = concat(
        lit("["),
        as_column(text),
        lit(f',{{"{_SENTINEL_FIELD}":"'),
        text_hash,
        lit('"}]'),
    )
    entries = from_json(
        wrapped, f"array<struct<{_SENTINEL_FIELD}: string>>", STRICT_JSON_OPTIONS
    )
    valid_flags = transform(
        entries,
        lambda entry, index: entry.isNotNull()
        & ((index == 0) | (entry[_SENTINEL_FIELD] == text_hash)),
    )
    return valid_flags.eqNullSafe(lit([True, True]))


def extract_variant(text: ColumnOrName, path: str) -> Column:
    """Extract the value at a path such as ``$.a[0].b`` from valid JSON as a variant, unaffected by other fields."""
    # A wildcard path returns the value as JSON, so a string keeps its quotes and cannot be mistaken for a number.
    wrapped = concat(lit("["), as_column(text), lit("]"))
    return try_parse_json(get_json_object(wrapped, "$[*]" + path.removeprefix("$")))


def as_number(variant: ColumnOrName) -> Column:
    """Cast the variant to double if it is a JSON number; otherwise return null."""
    return when(
        ~schema_of_variant(variant).isin("STRING", "BOOLEAN"),
        as_column(variant).try_cast("double"),
    )


def as_string(variant: ColumnOrName) -> Column:
    """Cast the variant to string if it is a JSON string; otherwise return null."""
    return when(
        schema_of_variant(variant) == "STRING", as_column(variant).cast("string")
    )


def extract_number_text(text: ColumnOrName, path: str, number: ColumnOrName) -> Column:
    """Return the original literal, such as ``25.10``, of the ``number`` parsed at a dotted ``path``.

    Parsers normalise numbers, so the literal is extracted from the raw text. The text is reparsed, with the
    literals quoted, only if the key occurs more than once.
    """
    member_pattern = (
        rf'("{re.escape(path.rpartition(".")[2])}"\s*:\s*)(-?[0-9][0-9.eE+-]*)'
    )
    literals = regexp_extract_all(text, lit(member_pattern), 2)
    is_unique = (size(literals) == 1) & (
        get(literals, 0).try_cast("double") == as_column(number)
    )
    reparsed = get_json_object(regexp_replace(text, member_pattern, '$1"$2"'), path)
    return when(is_unique, get(literals, 0)).when(
        as_column(number).isNotNull(), reparsed
    )
