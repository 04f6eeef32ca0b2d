"""Helpers for lead ids: "L-" followed by a number allocated in blocks per partner batch."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

LEAD_ID_PREFIX = "L-"


def lead_number() -> Column:
    """Extract the numeric part of `lead_id`. Non-canonical ids return null, so no two ids share a number."""
    return regexp_extract(
        "lead_id", rf"\A{LEAD_ID_PREFIX}([1-9]\d{{0,17}})\z", 1
    ).try_cast("long")


def normalize_lead_id(term: str) -> str:
    """Convert a search term to a lead id, adding the prefix if the term is numeric."""
    return LEAD_ID_PREFIX + term if re.fullmatch("[0-9]+", term) else term
