"""ICD-10 (CIE-10) diagnosis codes."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each main disease group to the first letters of its codes.
DISEASE_GROUPS = {
    "A-B": "AB",
    "C-D": "CD",
    "E": "E",
    "I": "I",
    "J": "J",
    "M": "M",
    "Z": "Z",
}


def is_well_formed(code: Column) -> Column:
    """Check whether a code is an uppercase letter, two digits and optionally a dot with one or two digits."""
    return code.rlike(r"\A[A-Z]\d\d(?:\.\d\d?)?\z")


def normalize_code(code: Column) -> Column:
    """Trim, uppercase and insert a missing dot, so that ' q473' becomes 'Q47.3'."""
    uppercased = F.translate(F.trim(code), ascii_lowercase, ascii_uppercase)
    normalized = F.regexp_replace(uppercased, r"\A([A-Z]\d\d)(\d\d?)\z", "$1.$2")
    return F.when(is_well_formed(code), code).otherwise(normalized)


def code_category(code: Column | str) -> Column:
    """Return the first character of a code, without normalising it."""
    return F.substring(code, 1, 1)


def disease_group(code: Column) -> Column:
    """Return the main disease group of a normalised code, 'other' if none matches, or null if malformed."""
    category = code_category(code)
    groups = [
        F.when(category.isin(*letters), group)
        for group, letters in DISEASE_GROUPS.items()
    ]
    return F.when(is_well_formed(code), F.coalesce(*groups, F.lit("other")))
