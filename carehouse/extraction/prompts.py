"""Build the prompts that ask a model to assign a diagnosis code to a note."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.models.dimensions import CATALOG_ORDER, catalog_entries
from carehouse.operators.dedup import nulls_last

# Number of catalog entries per prompt, and the sampling parameters for every request.
CONTEXT_ENTRIES = 50
TEMPERATURE = 0.3
MAX_TOKENS = 300

_PROMPT_HEADER = (
    "You are a physician who codes diagnoses with ICD-10 (CIE-10). "
    "Read the consultation note below and decide which diagnosis it supports.\n\nSpecialty: "
)
_NOTE_PREFIX = "\n\nNote:\n"
_CONTEXT_PREFIX = "\n\nSome catalog entries, to show how codes are written:\n"
_EXAMPLE_PREFIX = "\n\nA worked example. Note:\n"
_EXAMPLE_CODE_PREFIX = "\nIts code: "
_PROMPT_FOOTER = (
    "\n\nUse null if the note supports no diagnosis, and rate your certainty from 0 to 100. "
    "Answer with only a JSON object that has the keys diagnosis_text, cie10_code and confidence."
)


def catalog_context(
    catalog_df: DataFrame, max_entries: int = CONTEXT_ENTRIES
) -> DataFrame:
    """Return one row with the catalog's size and its first entries in code order, as '- code: name' lines."""
    entries_df = catalog_entries(catalog_df)
    line = F.concat(
        F.lit("- "),
        "cie10_code",
        F.lit(": "),
        F.coalesce("diagnosis_name", F.lit("None")),
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(*nulls_last(*CATALOG_ORDER), line.alias("line")))
    )
    return (
        entries_df.orderBy(*[F.asc_nulls_last(name) for name in CATALOG_ORDER])
        .limit(max_entries)
        .agg(
            F.count("*").alias("lines"),
            F.array_join(sorted_entries["line"], "\n").alias("context"),
        )
        .select(
            entries_df.agg(F.count("*")).scalar().alias("catalog_entries"),
            "lines",
            "context",
        )
    )


def prompt_context(catalog_df: DataFrame) -> str:
    """Return the lines of `catalog_context` as the context string for `build_coding_requests`."""
    return catalog_context(catalog_df).select("context").first().context


def build_coding_requests(
    notes_df: DataFrame, context: str | None, examples: Column | str | None = None
) -> DataFrame:
    """Add a self-contained `prompt` and its sampling parameters to each row that has a note.

    The note is neither truncated nor escaped, and the same goes for each `note` and `code` in the few-shot `examples`
    array. Without a `context` the prompt ends after the note, and the caller must append the shared `prompt_suffix`.
    """

    def format_example(example: Column) -> Column:
        return F.concat(
            F.lit(_EXAMPLE_PREFIX),
            example["note"],
            F.lit(_EXAMPLE_CODE_PREFIX),
            example["code"],
        )

    prompt = F.concat(
        F.lit(_PROMPT_HEADER),
        F.coalesce("specialty", F.lit("")),
        F.lit(_NOTE_PREFIX),
        "closure_json",
    )
    if examples is not None:
        examples_text = F.array_join(F.transform(examples, format_example), "")
        prompt = F.concat(
            prompt,
            F.lit(_CONTEXT_PREFIX + context),
            examples_text,
            F.lit(_PROMPT_FOOTER),
        )
    elif context is not None:
        prompt = F.concat(prompt, F.lit(prompt_suffix(context)))
    request_columns = {
        "prompt": prompt,
        "temperature": F.lit(TEMPERATURE),
        "max_tokens": F.lit(MAX_TOKENS),
    }
    return notes_df.filter(F.isnotnull("closure_json")).withColumns(request_columns)


def prompt_suffix(context: str) -> str:
    """Return the text that follows the note in every prompt without few-shot examples."""
    return _CONTEXT_PREFIX + context + _PROMPT_FOOTER


def setup_digest(model_name: str, context: str) -> str:
    """Return a SHA-256 digest of everything in a request except the note and its specialty."""
    parts = (
        model_name,
        _PROMPT_HEADER,
        _NOTE_PREFIX,
        _CONTEXT_PREFIX,
        context,
        _PROMPT_FOOTER,
        TEMPERATURE,
        MAX_TOKENS,
    )
    return hashlib.sha256(repr(parts).encode()).hexdigest()
