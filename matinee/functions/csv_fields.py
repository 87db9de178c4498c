"""Field parsing and validation for external CSV lines, where malformed lines need a rejection reason, not a null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep the JVM's regex engine from recursing once per character of a long title.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+)'
_THREE_FIELDS_PATTERN = rf"\A{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}\z"


def split_and_strip_fields(line: Column | str) -> Column:
    """Split the line on every comma and strip spaces, carriage returns and quotes from each field."""
    return F.transform(F.split(line, ","), lambda field: F.btrim(field, F.lit(' \r"')))


def extract_quoted_field(line: Column | str, position: int) -> Column:
    """Extract and unquote field 1, 2 or 3 of a three-field record. Malformed records return an empty string."""
    field = F.regexp_extract(line, _THREE_FIELDS_PATTERN, position)
    return F.replace(F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))


def has_three_fields(line: Column) -> Column:
    """Check for exactly three fields, each either free of commas and quotes or quoted with inner quotes doubled."""
    return line.rlike(_THREE_FIELDS_PATTERN)


def is_integer(text: Column) -> Column:
    """Check for 1 to 18 ASCII digits, which always fit in a 64-bit integer."""
    return text.rlike(r"\A[0-9]{1,18}\z")


def is_decimal(text: Column) -> Column:
    """Check for ASCII digits with an optional fractional part and no sign, exponent or decimal comma."""
    return text.rlike(r"\A[0-9]+(\.[0-9]+)?\z")
