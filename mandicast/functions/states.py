"""Indian state names and normalization of their spelling variants to a canonical key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, replace

from mandicast.functions.text import (
    ColumnOrName,
    lookup,
    null_as_empty,
    normalize_whitespace,
)

# India's 28 states, followed by the four union territories used in weather file names.
STATE_NAMES = (
    "Andhra Pradesh",
    "Arunachal Pradesh",
    "Assam",
    "Bihar",
    "Chhattisgarh",
    "Goa",
    "Gujarat",
    "Haryana",
    "Himachal Pradesh",
    "Jharkhand",
    "Karnataka",
    "Kerala",
    "Madhya Pradesh",
    "Maharashtra",
    "Manipur",
    "Meghalaya",
    "Mizoram",
    "Nagaland",
    "Odisha",
    "Punjab",
    "Rajasthan",
    "Sikkim",
    "Tamil Nadu",
    "Telangana",
    "Tripura",
    "Uttar Pradesh",
    "Uttarakhand",
    "West Bengal",
    "Jammu and Kashmir",
    "Ladakh",
    "Delhi",
    "Puducherry",
)

# Maps former names and common misspellings to the current state name.
STATE_ALIASES = {
    "orissa": "odisha",
    "pondicherry": "puducherry",
    "uttrakhand": "uttarakhand",
    "uttaranchal": "uttarakhand",
    "chattisgarh": "chhattisgarh",
    "delhi nct": "delhi",
    "nct of delhi": "delhi",
    "telengana": "telangana",
    "himanchal pradesh": "himachal pradesh",
    "dadra and nagar haveli": "dadra and nagar haveli and daman and diu",
    "daman and diu": "dadra and nagar haveli and daman and diu",
}


def state_key(name: ColumnOrName) -> Column:
    """Return the canonical lowercase state name, resolving aliases. Blank names yield an empty string."""
    normalized = normalize_whitespace(replace(lower(name), lit("&"), lit(" and ")))
    return null_as_empty(coalesce(lookup(STATE_ALIASES, normalized), normalized))
