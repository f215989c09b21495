"""Lenient JSON parsing against a declared schema.

Fields are matched by name. A field that is missing or has the wrong type becomes null without
affecting any other field or record. Duplicate keys resolve to the last value, and there is no limit
on string length, number length or nesting depth.

Spark returns values of any type as text, so `12` and `"12"` are indistinguishable. Documents are
therefore preprocessed with `mark_strings`, which prefixes every string, including keys, with a
marker. The first character of a raw value then identifies its JSON type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    expr,
    from_json,
    least,
    lit,
    map_contains_key,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructType,
)

from airloom.functions.numbers import parse_finite

# Reader options that disable the parser's size limits.
UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

_OPTIONS = UNLIMITED_PARSER_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failure",
}

_STRING_MARKER = "~"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'

# Matches a short unescaped string, a key too long to parse (name discarded), or any other string.
_SHORT = r'([^"\\]{0,999}+)"'
_LONG_KEY = r'(?:[^"\\]|\\.){1000,}+"(?=\s*+:)'
_ANY_STRING = rf'"(?:{_SHORT}|{_LONG_KEY}|({_STRING_CONTENT})(?:"|\\?\z))'

# Spark cannot return a value nested much deeper than this, and no schema needs that depth.
_MAX_DEPTH = 100


def mark_strings(document: Column) -> Column:
    """Prefix every JSON string with the marker that the other functions in this module expect."""
    return regexp_replace(document, _ANY_STRING, f'"{_STRING_MARKER}$1$2"')


def unmark_strings(value: Column) -> Column:
    """Strip the string markers from an object or array to restore plain JSON."""
    return regexp_replace(value, f'"{_STRING_MARKER}({_STRING_CONTENT}")', '"$1')


def is_json_object(document: Column) -> Column:
    """Check whether a marked document is a single valid JSON object.

    Spark's parser stops after the first complete value. Wrapping the document in an array, followed
    by a sentinel element, detects any trailing content.
    """
    wrapped = concat(lit('{"all":['), document, lit(',{"end":1}]}'))
    schema = "struct<all: array<struct<end: int>>, failure: string>"
    expected = expr(
        f"CAST(struct(array(struct(int(NULL)), struct(1)), NULL) AS {schema})"
    )
    return from_json(wrapped, schema, _OPTIONS).eqNullSafe(expected)


def get_member(document: Column, key: str) -> Column:
    """Return the raw value of a top-level key in a document that satisfies `is_json_object`."""

    def parse(text: Column) -> Column:
        return from_json(
            text, f"`{_STRING_MARKER}{key}` string, failure string", _OPTIONS
        )

    def retry_if_failed(parsed: Column) -> Column:
        return when(parsed["failure"].isNull(), parsed).otherwise(
            parse(_truncate_nesting(document))
        )

    return get_field(transform(array(parse(document)), retry_if_failed)[0], key)


def as_list(value: Column) -> Column:
    """Return an array's raw elements. An object is wrapped in an array; anything else is null."""
    elements = from_json(value, "array<string>", _OPTIONS)
    return when(value.startswith("["), elements).when(is_object(value), array(value))


def is_object(value: Column) -> Column:
    """Check whether a raw value is a JSON object."""
    return value.startswith("{")


def has_key(value: Column, key: str) -> Column:
    """Check whether a raw JSON object contains a key, even if its value is null."""
    return map_contains_key(
        from_json(value, "map<string, string>", _OPTIONS), _STRING_MARKER + key
    )


def parse_object(value: Column, schema: StructType) -> Column:
    """Parse an object into raw field values for `get_field`. Keys must match the schema exactly."""
    return when(is_object(value), from_json(value, _text_type(schema), _OPTIONS))


def get_field(parsed: Column, *path: str) -> Column:
    """Return the raw value at a key path in the result of `parse_object`."""
    for key in path:
        parsed = parsed[_STRING_MARKER + key]
    return parsed


def as_string(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def as_integer(value: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse an integer that fits `data_type`. Anything else, including quoted digits, is null."""
    return regexp_replace(value, r"\.0$", "").try_cast(data_type)


def cast_to_schema(value: Column, data_type: DataType) -> Column:
    """Cast a raw value to `data_type`. JSON keys are camelCase; missing arrays become empty."""
    if isinstance(data_type, StructType):
        # Use a higher-order function so the object is parsed once rather than once per field.
        wrapped = array(parse_object(value, _with_camel_case(data_type)))
        return transform(wrapped, lambda parsed: _cast_fields(parsed, data_type))[0]
    if isinstance(data_type, ArrayType):
        items = transform(
            as_list(value), lambda item: cast_to_schema(item, data_type.elementType)
        )
        return coalesce(items, array().cast(data_type))
    if isinstance(data_type, StringType):
        return as_string(value)
    if isinstance(data_type, BooleanType):
        return when(value.isin("true", "false"), value == "true")
    return (
        parse_finite(value)
        if isinstance(data_type, DoubleType)
        else as_integer(value, data_type)
    )


def _cast_fields(parsed: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, StructType):
        return cast_to_schema(parsed, data_type)
    fields = (
        _cast_fields(get_field(parsed, _camel_case(field.name)), field.dataType).alias(
            field.name
        )
        for field in data_type
    )
    return when(parsed.isNotNull(), struct(*fields))


def _truncate_nesting(document: Column) -> Column:
    """Empty the document's arrays and objects at depth `_MAX_DEPTH` and deeper."""
    tokens = regexp_extract_all(
        document, lit(rf'(?:"{_STRING_CONTENT}"|[^"\[\]{{}}]++)++|.'), 0
    )

    def consume_token(acc: Column, token: Column) -> Column:
        depth_delta = (
            when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        is_within_limit = acc["depth"] + least(depth_delta, lit(0)) < _MAX_DEPTH
        text = when(is_within_limit, concat(acc["text"], token)).otherwise(acc["text"])
        return struct((acc["depth"] + depth_delta).alias("depth"), text.alias("text"))

    initial_state = struct(lit(0).alias("depth"), lit("").alias("text"))
    return aggregate(tokens, initial_state, consume_token)["text"]


def _text_type(data_type: DataType) -> str:
    if not isinstance(data_type, StructType):
        return "string"
    fields = (
        f"`{_STRING_MARKER}{field.name}`: {_text_type(field.dataType)}"
        for field in data_type
    )
    return f"struct<{', '.join(fields)}>"


def _with_camel_case(data_type: DataType) -> DataType:
    if not isinstance(data_type, StructType):
        return data_type
    camel_case_schema = StructType()
    for field in data_type:
        camel_case_schema.add(_camel_case(field.name), _with_camel_case(field.dataType))
    return camel_case_schema


def _camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)
