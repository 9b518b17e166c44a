"""Executor-side model calls, with rate limiting, retries and per-request error handling."""

import json
import re
import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa

REPLY_SCHEMA = "request_key binary, reply_text string, error_text string"

# Maximum number of requests and replies a task holds as Python objects at a time.
_REQUEST_BATCH_SIZE = 500


class Request(NamedTuple):
    """A coding request for one note. A hosted model needs only the prompt and the two sampling parameters."""

    specialty: str | None
    closure_json: str
    prompt: str
    temperature: float
    max_tokens: int


Model = Callable[[Request], str]


class TransientModelError(Exception):
    """Raised by a model for a retryable failure, such as a rate limit or a timeout.

    Any other exception with a `retry_after` attribute, in seconds, is also retried.
    """

    def __init__(self, message: str, retry_after: float = 0.0):
        super().__init__(message)
        self.retry_after = retry_after


class CallLimits(NamedTuple):
    """Cluster-wide concurrency, rate limit and retry settings. By default each core makes one call at a time.

    Replies are persisted after about `calls_per_task` calls, which limits the work repeated if an executor is lost.
    """

    concurrent_calls: int | None = None
    calls_per_minute: float | None = None
    retries: int = 2
    backoff_seconds: float = 1.0
    calls_per_task: int = 50_000


def call_model(
    batches: Iterator[pa.RecordBatch],
    connect: Callable[[], Model],
    limits: CallLimits,
    prompt_ending: str = "",
) -> Iterator[pa.RecordBatch]:
    """Send a partition's requests sequentially over one connection, throttled to its share of the rate limit.

    `prompt_ending` is appended to each prompt only when it is sent.
    """
    model = connect()
    min_interval = (
        60.0 * limits.concurrent_calls / limits.calls_per_minute
        if limits.calls_per_minute
        else 0.0
    )
    next_call_at = time.monotonic()

    def call_with_retries(request: Request) -> tuple[str | None, str | None]:
        nonlocal next_call_at
        for attempt in range(limits.retries + 1):
            if (wait_seconds := next_call_at - time.monotonic()) > 0:
                time.sleep(wait_seconds)
            next_call_at = time.monotonic() + min_interval
            try:
                return _sanitise_text(model(request)), None
            except Exception as error:
                error_text = _sanitise_text(f"{type(error).__name__}: {error}")
                if not hasattr(error, "retry_after"):
                    break
                retry_delay = max(
                    error.retry_after or 0.0, limits.backoff_seconds * 2**attempt
                )
                next_call_at = max(next_call_at, time.monotonic() + retry_delay)
        return None, error_text

    for batch in _slice_batches(batches):
        fields = {field: batch[field].to_pylist() for field in Request._fields}
        fields["prompt"] = (prompt + prompt_ending for prompt in fields["prompt"])
        results = [
            call_with_retries(request) for request in map(Request, *fields.values())
        ]
        yield pa.record_batch(
            {
                "request_key": batch["request_key"],
                "reply_text": pa.array([reply for reply, _ in results], pa.string()),
                "error_text": pa.array(
                    [error_text for _, error_text in results], pa.string()
                ),
            }
        )


def quoted_code_model() -> Model:
    """Return an offline model that extracts the first ICD-10 code in the note, for dry runs and as a baseline."""
    code_pattern = re.compile(r"[A-Z][0-9]{2}(?:\.[0-9])?")

    def predict(request: Request) -> str:
        if not request.closure_json.strip(" "):
            raise ValueError("the note is blank")
        match = code_pattern.search(request.closure_json)
        return json.dumps(
            {"cie10_code": match.group()}
            if match
            else {"cie10_code": None, "confidence": 0}
        )

    return predict


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _REQUEST_BATCH_SIZE):
            yield batch.slice(start, _REQUEST_BATCH_SIZE)


def _sanitise_text(text: str) -> str:
    """Reject non-string values, and replace the unpaired surrogates that a truncated reply can end with."""
    if not isinstance(text, str):
        raise TypeError(f"the model returned {type(text).__name__}, not text")
    return text.encode(errors="replace").decode()
