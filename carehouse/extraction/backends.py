"""Extraction backends: a caller-supplied model, or a log of earlier calls.

Notes are health data, so there is no default model and nothing here opens a connection by itself.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.extraction import calls
from carehouse.extraction.answers import AnswerProvider, ExtractionRun, join_answers
from carehouse.extraction.prompts import (
    build_coding_requests,
    prompt_context,
    prompt_suffix,
    setup_digest,
)
from carehouse.extraction.replies import parse_replies
from carehouse.operators.dedup import keep_last
from carehouse.operators.ordered import running_total, with_running_aggregates
from carehouse.sources.scratch import materialize
from carehouse.sources.warehouse import Warehouse

# Serialize the executor-side module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(calls)

_CALL_ORDER = ["replied_at", "reply_id"]
_NUM_HASH_BUCKETS = 1 << 30


class Backend(Protocol):
    """Interface for extracting diagnoses from notes."""

    name: str

    def answer(
        self,
        notes_df: DataFrame,
        catalog_df: DataFrame | None,
        run: ExtractionRun | None = None,
    ) -> DataFrame:
        """Return every row of `notes_df` once, with the answer columns, `error_text` and `answered_by` added.

        Answers are persisted in the warehouse of `run`. Without a run, they last only until the application ends.
        """


@dataclass(frozen=True)
class LiveModel:
    """Calls a model from the executors. `connect` runs once per task and returns the function to call.

    Stored answers are reused as long as `name` and the prompt are unchanged, so give each model a unique name.
    """

    connect: Callable[[], calls.Model]
    name: str = "caller-supplied model"
    limits: calls.CallLimits = calls.CallLimits()

    def answer(
        self,
        notes_df: DataFrame,
        catalog_df: DataFrame | None,
        run: ExtractionRun | None = None,
    ) -> DataFrame:
        """Send one request per distinct (specialty, note) pair that has no stored successful result."""
        if catalog_df is None:
            raise ValueError(
                "prompts show catalog entries, so a live model needs the diagnosis catalog"
            )
        spark = notes_df.sparkSession
        context = prompt_context(catalog_df)
        num_tasks = (
            self.limits.concurrent_calls or spark.sparkContext.defaultParallelism
        )
        limits = self.limits._replace(concurrent_calls=num_tasks)
        process_partition = partial(
            calls.call_model,
            connect=self.connect,
            limits=limits,
            prompt_ending=prompt_suffix(context),
        )

        def fetch_answers(requests_df: DataFrame) -> Iterator[DataFrame]:
            for batch_df in _split_into_batches(
                requests_df, num_tasks * self.limits.calls_per_task
            ):
                # The shared prompt suffix is much longer than a note, so ship it once per task instead of per row.
                prompts_df = build_coding_requests(
                    batch_df.repartition(num_tasks, "request_key"), context=None
                )
                yield parse_replies(
                    prompts_df.mapInArrow(process_partition, calls.REPLY_SCHEMA)
                )

        provider = AnswerProvider(
            self.name,
            setup_digest(self.name, context),
            ("specialty", "closure_json"),
            fetch_answers,
        )
        return (run or ExtractionRun(Warehouse.temporary(spark))).answer(
            notes_df, provider
        )


@dataclass(frozen=True)
class RecordedReplies:
    """Replays the latest logged call for each note's consultation, even if that call failed.

    The log is already durable and needs no model calls, so nothing is persisted and new log entries always apply.
    """

    replies: DataFrame
    name: str = "recorded model replies"

    def answer(
        self,
        notes_df: DataFrame,
        catalog_df: DataFrame | None = None,
        run: ExtractionRun | None = None,
    ) -> DataFrame:
        latest_df = keep_last(self.replies, ["consulta_id"], _CALL_ORDER).drop(
            *_CALL_ORDER
        )
        return join_answers(
            notes_df, parse_replies(latest_df), ["consulta_id"]
        ).withColumn("answered_by", F.lit(self.name))


@dataclass(frozen=True)
class RecordedAttempts:
    """Replays a consultation's n-th logged call on its n-th attempt. If there is none, the attempt is not counted."""

    replies: DataFrame
    name: str = "recorded model replies"

    def answer(
        self,
        notes_df: DataFrame,
        catalog_df: DataFrame | None = None,
        run: ExtractionRun | None = None,
    ) -> DataFrame:
        def fetch_answers(requests_df: DataFrame) -> Iterator[DataFrame]:
            yield requests_df.join(self._answers, ["consulta_id", "attempt"])

        provider = AnswerProvider(self.name, self.name, ("consulta_id",), fetch_answers)
        return (
            run or ExtractionRun(Warehouse.temporary(notes_df.sparkSession))
        ).answer(notes_df, provider)

    @cached_property
    def _answers(self) -> DataFrame:
        parsed_df = parse_replies(self.replies).distinct()
        attempts_df = with_running_aggregates(
            parsed_df, ["consulta_id"], _CALL_ORDER, attempt=running_total(F.lit(1))
        )
        return materialize(attempts_df.drop(*_CALL_ORDER))


def _split_into_batches(requests_df: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Split requests into batches by hash bucket.

    Each batch's results are persisted before the next starts, so an interruption or a lost task repeats few calls.
    """
    hash_bucket = F.pmod(F.xxhash64("request_key"), F.lit(_NUM_HASH_BUCKETS))
    # Sort by hash bucket so that each batch reads only its own files.
    bucketed_df = materialize(requests_df.withColumn("lot", hash_bucket).orderBy("lot"))
    num_batches = math.ceil(bucketed_df.count() / batch_size)
    for i in range(num_batches):
        yield bucketed_df.filter(
            F.col("lot").between(
                i * _NUM_HASH_BUCKETS // num_batches,
                (i + 1) * _NUM_HASH_BUCKETS // num_batches - 1,
            )
        )
