"""Strict parsers for CSV fields, timestamps and booleans. Malformed input returns null instead of raising."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)

from followthrough.functions.common import ColumnLike, as_column, first_match
from followthrough.functions.wallclock import (
    MICROSECOND,
    UNIX_EPOCH,
    timestamp_ntz_literal,
)

# Accepted boolean strings (case-insensitive).
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")

# yyyy-MM-dd H:mm with optional seconds. The subsequent cast rejects invalid dates.
_DEFAULT_TIMESTAMP_PATTERN = (
    r"\A *(?!0000)\d{4}-\d\d-\d\d (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)? *\z"
)

# One RFC 4180 field. Possessive quantifiers keep matching linear in the field length.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def parse_timestamp(text: ColumnLike, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse a string as `timestamp_ntz`, ignoring surrounding spaces.

    Try the default format first, then `fallback_formats`, which are Spark patterns such as "M/d/yyyy H:mm".
    """
    text = as_column(text)

    def parse_with_format(pattern: str) -> Column:
        # Parse as UTC, because the time may fall in a DST gap in the session time zone.
        instant = try_to_timestamp(concat(trim(text), lit(" Z")), lit(f"{pattern} X"))
        return timestamp_ntz_literal(UNIX_EPOCH) + lit(MICROSECOND) * unix_micros(
            instant
        )

    return coalesce(
        when(text.rlike(_DEFAULT_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")),
        *map(parse_with_format, fallback_formats),
    )


def parse_boolean(text: ColumnLike) -> Column:
    """Parse a string as a boolean, ignoring case and surrounding spaces."""
    text = as_column(text)
    token_groups = ((TRUE_VALUES, True), (FALSE_VALUES, False))
    return first_match(
        *(
            (text.rlike(rf"(?i)\A *(?:{'|'.join(tokens)}) *\z"), value)
            for tokens, value in token_groups
        )
    )


def split_csv_line(line: ColumnLike) -> Column:
    """Split a CSV line into an array of values, or return null if its quoting is malformed.

    An unquoted empty field becomes null; a quoted one becomes an empty string.
    """
    line = as_column(line)
    fields = first_match(
        (~line.contains('"'), split(line, ",")),
        (
            line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
            regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),")),
        ),
    )
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return first_match(
        (field.startswith('"'), replace(inner, lit('""'), lit('"'))),
        (field != "", field),
    )
