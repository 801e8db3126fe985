"""Column expressions for phone numbers, JSON payloads and timestamps in service-desk records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    date_from_unix_date,
    floor,
    from_json,
    get,
    length,
    lit,
    map_entries,
    regexp_replace,
    size,
    try_element_at,
    unix_seconds,
    when,
    xxhash64,
)

# The callback service requires ten digits and accepts this placeholder for invalid numbers.
MIN_PHONE_DIGITS = 10
PLACEHOLDER_PHONE = "9999999999"

# Strict JSON parsing, with no limit on string length.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def _extract_digits(phone: Column) -> Column:
    return regexp_replace(phone, r"\P{Nd}", "")


def phone_status(phone: Column) -> Column:
    """Classify a phone number as ``missing``, ``too_short`` or ``ok``."""
    return (
        when(phone.isNull(), "missing")
        .when(length(_extract_digits(phone)) < MIN_PHONE_DIGITS, "too_short")
        .otherwise("ok")
    )


def clean_phone(phone: Column) -> Column:
    """Return the phone number's Unicode decimal digits, or the placeholder if there are too few."""
    digits = _extract_digits(phone)
    return when(length(digits) >= MIN_PHONE_DIGITS, digits).otherwise(PLACEHOLDER_PHONE)


def json_object(text: Column) -> Column:
    """Parse ``text`` into a map of top-level fields, or null unless it is exactly one JSON object.

    Strings are unquoted; other values are returned as compact JSON in their original order.
    Spark's parsers ignore trailing content after the first value, so the text is wrapped in an
    array that must end with a sentinel. The sentinel is the text's hash, so input cannot forge it.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"seal":'), sentinel, lit("}]"))
    parsed = from_json(wrapped, "array<map<string,string>>", JSON_OPTIONS)
    validated = F.filter(
        array(parsed),
        lambda values: (size(values) == 2) & (get(values, 1)["seal"] == sentinel),
    )
    return get(get(validated, 0), 0)


def get_json_field(fields: Column, name: str) -> Column:
    """Look up a field in a ``json_object`` map, returning the last value for duplicate keys."""
    matches = F.filter(map_entries(fields), lambda entry: entry["key"] == name)
    return try_element_at(matches, lit(-1))["value"]


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
