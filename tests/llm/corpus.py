"""Small test corpora. All languages, words and texts are synthetic."""

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ta ri mo ken lus ap ne".split(),
    "bb": "sch öl wir ug berg tz ei".split(),
    "cc": "qué ñi dos ja vu ción ll".split(),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score predicted kept label key count uses node component bucket digest n_shingles text_hash row place sketch "
    "lang_pred token_ids token_offsets decoded views content metadata categories votes target item_id held_out learn"
).split()


def words(chance: random.Random, count: int, lang: str = "aa") -> list[str]:
    """Sample words from a Zipf-like distribution, with a few very frequent words and a long tail."""
    vocabulary = [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(SYLLABLES[lang], repeat=size)
    ]
    return chance.choices(
        vocabulary, [1 / rank for rank in range(5, len(vocabulary) + 5)], k=count
    )


def prose(chance: random.Random, count: int, lang: str = "aa") -> str:
    return "".join(
        word + chance.choice([" "] * 10 + [", ", ". ", ".\n"])
        for word in words(chance, count, lang)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of values for the schema's leading columns."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and blank text, a duplicate row, a duplicate id and text longer than a batch."""
    rng = random.Random(1)
    duplicate_row = (-4, prose(rng, 30), "aa", "web", 1)
    return [
        (None, None, None, None, None),
        (None, "no id at all", "aa", None, None),
        (-1, None, "aa", "web", None),
        (-2, "", None, "web", 0),
        (-3, " \t\r\n\x0b\x0c", "bb", None, 6),
        duplicate_row,
        duplicate_row,
        (-5, "one id", "aa", "web", 6),
        (-5, "two texts", "aa", "web", 9),
        (-6, "\x00 😀\xa0É É 12 " + "x" * 5000, "cc", "", -1),
        (-7, prose(rng, 200_000), "aa", "web", None),
    ]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES}
    )
