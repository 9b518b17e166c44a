"""String helpers for free text and column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word boundaries in a column name: a camelCase transition or a run of non-alphanumeric characters.
WORD_BREAK = "(?<=[a-z])(?=[A-Z])|[^A-Za-z0-9]+"


def null_if_empty(text: Column) -> Column:
    """Replace the empty string with null."""
    return F.nullif(text, F.lit(""))


def fold(text: Column) -> Column:
    """Strip accents, lowercase and trim text for case- and accent-insensitive comparison."""
    # Spark has no function for canonical decomposition, but it bundles ICU for its collations.
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(False)
    )
    return F.when(
        text.isNotNull(), F.trim(F.lower(F.regexp_replace(decomposed, r"\p{M}+", "")))
    )


def words(text: Column) -> Column:
    """Normalise text with `fold` and tokenise it into runs of letters a-z and digits, in order."""
    return F.regexp_extract_all(fold(text), F.lit("[a-z0-9]+"), 0)


def snake_case(name: Column) -> Column:
    """Convert a column name to snake_case: 'OficinaOrigen' and 'Oficina origen' become 'oficina_origen'."""
    separated = F.regexp_replace(name, WORD_BREAK, "_")
    return F.lower(F.btrim(separated, F.lit("_")))


def concat_non_blank(separator: str, *parts: Column | str) -> Column:
    """Concatenate the trimmed parts, skipping nulls and blanks. Return null if none remain."""
    return null_if_empty(
        F.concat_ws(separator, *[null_if_empty(F.trim(part)) for part in parts])
    )


def digest(*columns: str) -> Column:
    """Hash columns with SHA-256 for null-safe equality comparison of long values."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
