"""Strict decoding of device JSON payloads that does not raise on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from hydrolake.schema import READING_COLUMNS, STRING, STRING_FIELDS, build_schema

_ERROR_FIELD = "error"
_END_MARKER = "end_of_text"
# Spark's JSON parser allows at most 1,000 nesting levels, and the envelope uses two.
MAX_DEPTH = 998
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR_FIELD,
}

_NUMBER = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?\z"
_DATE_AND_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?"
_UTC_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_EXTENDED_FORMAT = r"\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:[.,]\d++)?)?"
_BASIC_FORMAT = r"\d{8}T\d{4}(?:\d\d(?:[.,]\d++)?)?"
# Rewrites that normalize either format for casting: separators, seconds, decimal point, time zone.
_TO_CASTABLE = (
    (r"\A(\d{4})(\d\d)(\d\d)T(\d\d)", "$1-$2-$3T$4:"),
    (r"(T\d\d:\d\d)(?=\d)", "$1:"),
    (r"(T\d\d:\d\d)(?!:)", "$1:00"),
    (",", "."),
    (r"(T[\d:.]++)\z", "$1Z"),
)

# Matches a JSON number whose key is a string field or contains Unicode escapes.
# Variable-length lookbehind is slow, so the reading columns are excluded first.
_NOT_READING_LOOKBEHIND = "".join(f'(?<!"{name}")' for name in READING_COLUMNS)
_NUMBER_IN_TEXT_FIELD = (
    rf'"(?=\s*+:\s*+[-\d]){_NOT_READING_LOOKBEHIND}'
    rf"""(?<=(?:{"|".join(STRING_FIELDS)}|\\u\w{{4,24}})")(\s*+:\s*+)"""
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)"
)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only whitespace."""
    return ~text.rlike(r"\S")


def reject_reason(text: Column) -> Column:
    """Return the rejection reason for text that could not be parsed as an event.

    `too_deep` marks an object that may be well-formed but has more than `MAX_DEPTH` bracket pairs.
    """
    n_open, n_close = (
        F.regexp_count(text, F.lit(pattern)) for pattern in (r"[\[{]", r"[\]}]")
    )
    too_deep = F.when((n_open > MAX_DEPTH) & (n_open == n_close), "too_deep")
    return (
        F.when(text.rlike(r"\A\s*+\{"), too_deep.otherwise("broken_object"))
        .when(is_blank(text), "blank")
        .otherwise("not_an_object")
    )


def parse_json_envelope(text: Column, schema: StructType) -> Column:
    """Wrap the text in a JSON envelope and parse it. Unwrap with `extract_single_object`.

    `from_json` stops after the first object, so on its own it accepts concatenated events or
    trailing garbage. Wrapping the text in an array followed by an end marker lets a single parse
    also verify that it is exactly one value. The marker is a hash of the text, so the input
    cannot forge it.

    Numbers in string fields are quoted first to avoid a lossy conversion through double.
    """
    quoted = F.regexp_replace(text, _NUMBER_IN_TEXT_FIELD, '"$1"$2"')
    suffix = F.lit(f',{{"{_END_MARKER}":"'), _end_marker_hash(text), F.lit('"}]}')
    wrapped = F.concat(F.lit('{"values":['), quoted, *suffix)
    element_schema = StructType([*schema, *build_schema(**{_END_MARKER: STRING})])
    envelope_schema = build_schema(
        values=ArrayType(element_schema), **{_ERROR_FIELD: STRING}
    )
    return F.from_json(wrapped, envelope_schema, _STRICT_JSON)


def extract_single_object(envelope: Column, text: Column) -> Column:
    """Return the parsed struct if the text was exactly one well-formed JSON object, else null."""
    values = envelope["values"]
    is_single_object = (
        envelope[_ERROR_FIELD].isNull()
        & (F.size(values) == 2)
        & (F.get(values, 1)[_END_MARKER] == _end_marker_hash(text))
    )
    return F.when(is_single_object, F.get(values, 0))


def parse_reading(text: Column) -> Column:
    """Parse the text as a finite double, or return null if it is invalid.

    The regex rejects values that a plain cast would accept, such as `NaN`, `7d` or `0x1p3`.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp (UTC if it has no offset), or return null if it is invalid.

    Seconds are optional. The regexes reject values that a plain cast would accept, such as a bare
    year or time.
    """
    castable = text
    for pattern, replacement in _TO_CASTABLE:
        castable = F.regexp_replace(castable, pattern, replacement)
    return (
        F.when(text.rlike(rf"{_DATE_AND_TIME}{_UTC_OFFSET}\z"), text)
        .when(text.rlike(rf"{_DATE_AND_TIME}\z"), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(rf"\A(?:{_EXTENDED_FORMAT}|{_BASIC_FORMAT}){_UTC_OFFSET}?\z"),
            castable,
        )
        .try_cast("timestamp")
    )


def _end_marker_hash(text: Column) -> Column:
    return F.xxhash64(text).cast("string")
