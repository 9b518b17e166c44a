"""Persist the result of every request so that diagnosis extraction is resumable.

Results are written to an append-only warehouse table during a run. On read, the latest result per request takes
precedence, except that a failure never supersedes a success. An interruption, a rate limit or a later refresh
therefore never repeats a successful call, and a failing model never overwrites an extracted code.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.extraction.replies import ANSWER_COLUMNS, OK, PENDING
from carehouse.functions.text import digest
from carehouse.operators.dedup import keep_last
from carehouse.operators.frames import create_report_df
from carehouse.operators.joins import (
    lookup_join,
    build_duplicate_bloom_filter,
    with_bloom_filter_flag,
)
from carehouse.sources.warehouse import Warehouse

ANSWERS_TABLE = "extraction_answers"

_SCHEMA = (
    "request_key binary, setup string, answered_by string, run_no int, status string, extracted_diagnosis string, "
    "extracted_cie10 string, confidence_score int, error_text string"
)


@dataclass(frozen=True)
class AnswerProvider:
    """A source of answers, with the metadata needed to store and reuse them."""

    name: str
    # Identifies everything other than the note that affects an answer, such as the model and the prompt template.
    setup: str
    # The note columns that make up a request.
    request_columns: Sequence[str]
    # Maps `request_key`, `attempt` and those columns to batches of `request_key`, the answer columns and `error_text`.
    ask: Callable[[DataFrame], Iterable[DataFrame]]


@dataclass(frozen=True)
class ExtractionRun:
    """One pass over a warehouse's unanswered requests. Each is sent once per run, up to `max_attempts` in total.

    A scheduler may pass an increasing `number`. Reusing one resumes that run, sending only its remaining requests.
    """

    warehouse: Warehouse
    number: int | None = None
    max_attempts: int | None = None

    def answer(self, notes: DataFrame, provider: AnswerProvider) -> DataFrame:
        """Send pending requests and return all notes with their answer, `attempts`, `answered_in_run` and `answered_by`.

        A request that succeeded under a different setup is sent again. Its old answer is used until the new setup
        succeeds.
        """
        number, run_metadata = self._place_among_runs()
        keyed_df = notes.withColumn("request_key", digest(*provider.request_columns))
        audit_columns = {
            "setup": F.lit(provider.setup),
            "answered_by": F.lit(provider.name),
            "run_no": F.lit(number),
        }
        for batch_df in provider.ask(self._open_requests(keyed_df, provider, number)):
            self.warehouse.append(
                ANSWERS_TABLE,
                batch_df.withColumns(audit_columns).to(self._stored().schema),
                **run_metadata
            )

        is_ok = F.col("status") == OK
        best_df = select_best_outcomes(self._stored(), provider.setup)
        result_columns = [*ANSWER_COLUMNS, "error_text", "attempts", "answered_by"]
        answers_df = best_df.select(
            "request_key",
            *result_columns,
            F.when(is_ok, F.col("run_no")).alias("answered_in_run")
        )
        return (
            join_answers(keyed_df, answers_df, ["request_key"])
            .fillna({"attempts": 0})
            .drop("request_key")
        )

    def _place_among_runs(self) -> tuple[int, dict]:
        """Return this run's sequence number among all runs, numbered or not, and the metadata to save for the next."""
        metadata = self.warehouse.notes(ANSWERS_TABLE)
        last_number, last_sequence_no = metadata.get("last_numbered_run", (None, None))
        if None not in (self.number, last_number) and self.number <= last_number:
            return (last_sequence_no if self.number == last_number else 0), {}
        sequence_no = metadata.get("runs", 0) + 1
        return sequence_no, {"runs": sequence_no} | (
            {}
            if self.number is None
            else {"last_numbered_run": (self.number, sequence_no)}
        )

    def _open_requests(
        self, keyed_df: DataFrame, provider: AnswerProvider, number: int
    ) -> DataFrame:
        attempts = F.count("*")
        is_closed = F.bool_or((F.col("status") == OK) | (F.col("run_no") >= number))
        if self.max_attempts is not None:
            is_closed |= attempts >= self.max_attempts
        same_setup_df = self._stored().filter(F.col("setup") == provider.setup)
        history_df = same_setup_df.groupBy("request_key").agg(
            is_closed.alias("is_closed"), (attempts + 1).alias("attempt")
        )
        requests_df = lookup_join(
            keyed_df.select("request_key", *provider.request_columns),
            history_df,
            "request_key",
        )
        return (
            requests_df.filter("is_closed IS NOT TRUE")
            .drop("is_closed")
            .fillna({"attempt": 1})
            .distinct()
        )

    def _stored(self) -> DataFrame:
        exists = self.warehouse.exists(ANSWERS_TABLE)
        return (
            self.warehouse.read(ANSWERS_TABLE)
            if exists
            else create_report_df(self.warehouse.spark, [], _SCHEMA)
        )


def select_best_outcomes(stored_df: DataFrame, setup: str) -> DataFrame:
    """Return the highest-priority result for each request, with its number of `attempts` under `setup`.

    Most requests have a single result, so only possible duplicates flagged by a Bloom filter are shuffled and ranked.
    """
    key_hash = F.xxhash64("request_key")
    is_current = F.col("is_current")
    results_df = stored_df.withColumn("is_current", F.col("setup") == setup).drop(
        "setup"
    )
    flagged_df = with_bloom_filter_flag(
        results_df,
        build_duplicate_bloom_filter(stored_df, key_hash),
        "_may_repeat",
        key_hash,
    )
    order_by = [F.col("status") == OK, "is_current", "run_no"]
    attempts = F.count_if(is_current).cast("int")
    deduplicated_df = keep_last(
        flagged_df.filter("_may_repeat"),
        ["request_key"],
        order_by,
        attempts.alias("attempts"),
    )
    unique_df = flagged_df.filter("NOT _may_repeat").withColumn(
        "attempts", is_current.cast("int")
    )
    return unique_df.unionByName(deduplicated_df).drop("is_current", "_may_repeat")


def join_answers(
    notes: DataFrame, answers_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join answers to notes. Unmatched notes are marked as pending, with confidence 0."""
    defaults = {
        "confidence_score": F.when(F.isnull("status"), 0).otherwise(
            F.col("confidence_score")
        ),
        "status": F.coalesce("status", F.lit(PENDING)),
    }
    return lookup_join(notes, answers_df, join_keys).withColumns(defaults)
