"""Normalization, validation and format detection for phone numbers and email addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, regexp_replace, right, trim, when

from followthrough.functions.common import ColumnLike, as_column, first_match

# Common North American phone number formats in partner data.
PHONE_FORMATS = {
    "dotted": r"\d{3}\.\d{3}\.\d{4}",
    "e164": r"\+1\d{10}",
    "parenthesized": r"\(\d{3}\) \d{3}-\d{4}",
    "dashed": r"\d{3}-\d{3}-\d{4}",
    "digits_only": r"\d{10}",
}


def phone_key(phone: ColumnLike = "phone") -> Column:
    """Normalize a phone to a person's identity key: "+1" plus up to ten trailing digits. Null for null input."""
    return concat(lit("+1"), right(regexp_replace(phone, "[^0-9]+", ""), lit(10)))


def is_dialable(key: ColumnLike = "phone_e164") -> Column:
    """Return whether a phone key has ten digits, with an area code and exchange that each start with 2-9."""
    return as_column(key).rlike(r"\A\+1[2-9]\d\d[2-9]\d{6}\z")


def phone_format(phone: ColumnLike = "phone") -> Column:
    """Return the name of the format that matches the entire string, or "other"."""
    phone = as_column(phone)
    cases = (
        (phone.rlike(rf"\A{pattern}\z"), name)
        for name, pattern in PHONE_FORMATS.items()
    )
    return first_match(*cases, otherwise="other")


def email_key(email: ColumnLike = "email") -> Column:
    """Trim and lowercase an email address. Return null if it has no "@"."""
    email = as_column(email)
    return when(email.contains("@"), lower(trim(email)))
