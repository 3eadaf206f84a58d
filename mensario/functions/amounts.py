"""Parse numeric amounts from published string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, rlike, when

# Up to 15 digits with optional dots as thousands separators, then a decimal comma and two digits.
_AMOUNT_PATTERN = r"\A *-?(?:[0-9]{1,15}|[0-9]{1,3}(?:\.[0-9]{3}){1,4}),[0-9]{2} *\z"


def parse_amount(text: Column | str) -> Column:
    """Parse an amount like ``1.234,56`` as the exact decimal 1234.56; null for other formats."""
    normalized = replace(replace(text, lit("."), lit("")), lit(","), lit("."))
    return when(rlike(text, lit(_AMOUNT_PATTERN)), normalized.try_cast("decimal(17,2)"))
