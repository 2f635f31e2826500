"""Column expressions for strings."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, translate, trim, when

# Matches a plain decimal number. A cast alone would also accept 'NaN', 'Infinity' and '0.91d'.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?\z"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged, regardless of locale."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal string as a double, ignoring surrounding spaces; null if malformed."""
    trimmed = trim(text)
    return when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
