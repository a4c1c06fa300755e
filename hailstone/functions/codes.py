"""Map the codes in a meter record to labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Code mappings from the trip feed's data dictionary.
VENDORS = {
    1: "Creative Mobile Technologies",
    2: "Curb Mobility",
    6: "Myle Technologies",
    7: "Helix",
}
RATE_CODES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
PAYMENT_TYPES = {
    0: "Flex fare",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
CARD_PAYMENT_TYPE = 1
CASH_PAYMENT_TYPE = 2


def decode(code: Column, labels: Mapping[int, str]) -> Column:
    """Return the label for ``code``, or 'Unknown' if the code is null or unmapped."""
    lookup = F.create_map(*(F.lit(part) for entry in labels.items() for part in entry))
    return F.coalesce(F.try_element_at(lookup, code), F.lit(UNKNOWN))


def decode_vendor(code: Column) -> Column:
    return decode(code, VENDORS)


def decode_rate_code(code: Column) -> Column:
    return decode(code, RATE_CODES)


def decode_payment_type(code: Column) -> Column:
    return decode(code, PAYMENT_TYPES)


def flag_to_boolean(flag: Column) -> Column:
    """Return true for exactly 'Y' and false for anything else, including null."""
    return flag.eqNullSafe("Y")
