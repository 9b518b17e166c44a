"""Few-shot examples for coding requests, selected from labeled notes of the same specialty."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carehouse.operators.joins import lookup_join


def with_examples(
    notes_df: DataFrame,
    labels_df: DataFrame,
    catalog_df: DataFrame,
    max_examples: int = 3,
) -> DataFrame:
    """Add `examples` to each note: up to `max_examples` structs of `id`, `note` and `code`.

    Examples cover the most frequently labeled catalog codes in the note's specialty. Any example with the same id or
    text as the note is excluded.
    """

    def is_different_note(example: Column) -> Column:
        return ~example["id"].eqNullSafe(F.col("consulta_id")) & (
            example["note"] != F.col("closure_json")
        )

    candidates_df = _top_examples_per_specialty(
        _example_per_code(notes_df, labels_df, catalog_df), max_examples
    )
    selected_examples = F.slice(
        F.filter(F.coalesce("examples", F.array()), is_different_note), 1, max_examples
    )
    return lookup_join(
        notes_df, candidates_df, "specialty", match_nulls=True
    ).withColumn("examples", selected_examples)


def _example_per_code(
    notes_df: DataFrame, labels_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Return the number of labeled `consultations` and one example per specialty and code.

    The example is the non-blank note with the lowest id, with ties broken by note text.
    """
    label_codes_df = labels_df.select("consulta_id", F.col("cie10").alias("cie10_code"))
    valid_labels_df = lookup_join(
        label_codes_df, catalog_df.select("cie10_code"), "cie10_code", "left_semi"
    )
    first_example = F.min(
        F.struct(
            F.col("consulta_id").alias("id"), "note", F.col("cie10_code").alias("code")
        )
    )
    return (
        lookup_join(
            notes_df.filter(F.trim("closure_json") != ""),
            valid_labels_df,
            "consulta_id",
            "inner",
        )
        .groupBy("specialty", "cie10_code", "consulta_id")
        .agg(F.min("closure_json").alias("note"))
        .groupBy("specialty", "cie10_code")
        .agg(F.count("*").alias("consultations"), first_example.alias("example"))
    )


def _top_examples_per_specialty(examples_df: DataFrame, max_examples: int) -> DataFrame:
    """Collect enough top-ranked `examples` per specialty to leave each note `max_examples` after excluding itself.

    A note excludes at most one example by id, so it needs only the first `max_examples + 1` with a different text.
    Capping each text at that many also caps the number excluded by text, so twice that many candidates are enough.
    """

    def rank_within(*partition_columns: str) -> Column:
        return F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(
                F.desc("consultations"), "cie10_code"
            )
        )

    return (
        examples_df.withColumn("rank", rank_within("specialty", "example.note"))
        .filter(F.col("rank") <= max_examples + 1)
        .withColumn("rank", rank_within("specialty"))
        .filter(F.col("rank") <= 2 * (max_examples + 1))
        .groupBy("specialty")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "example")))["example"].alias(
                "examples"
            )
        )
    )
