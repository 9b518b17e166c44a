"""Parse the diagnosis, code and confidence score from model replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.functions.json_text import (
    as_number_text,
    as_string,
    has_key,
    parse_object,
    value_at,
)
from carehouse.functions.numbers import rounded_integer
from carehouse.operators.frames import with_pushdown_barrier

OK = "ok"
UNREADABLE = "unreadable"
CALL_FAILED = "call_failed"
PENDING = "pending"

# Used when a reply parses successfully but has no confidence key.
DEFAULT_CONFIDENCE = 70

ANSWER_COLUMNS = (
    "status",
    "extracted_diagnosis",
    "extracted_cie10",
    "confidence_score",
)

_FENCE = "```"
_JSON_FENCE = "```json"


def strip_code_fence(reply: Column) -> Column:
    """Return the contents of the first JSON code fence, falling back to the first plain fence, then the whole reply."""

    def extract_fenced(opening_fence: str) -> Column:
        after_fence = F.substr(
            reply, F.instr(reply, opening_fence) + len(opening_fence)
        )
        return F.when(
            reply.contains(opening_fence), F.substring_index(after_fence, _FENCE, 1)
        )

    return F.coalesce(extract_fenced(_JSON_FENCE), extract_fenced(_FENCE), reply)


def parse_replies(replies_df: DataFrame) -> DataFrame:
    """Replace `reply_text` with the answer columns. Failed calls and unparseable replies get confidence 0."""
    answer = F.col("_answer")
    raw_confidence = F.col("_stated")
    confidence = (
        F.when(answer.isNull(), 0)
        .when(has_key(answer, "confidence"), rounded_integer(raw_confidence))
        .otherwise(DEFAULT_CONFIDENCE)
    )
    columns = {
        "status": F.when(F.isnull("reply_text"), CALL_FAILED)
        .when(answer.isNull(), UNREADABLE)
        .otherwise(OK),
        "extracted_diagnosis": as_string(value_at(answer, "diagnosis_text")),
        "extracted_cie10": as_string(value_at(answer, "cie10_code")),
        "confidence_score": confidence,
    }
    stripped_df = replies_df.withColumn(
        "reply_text", strip_code_fence(F.col("reply_text"))
    )
    return (
        with_pushdown_barrier(stripped_df, "_answer", parse_object(F.col("reply_text")))
        .withColumn("_stated", value_at(answer, "confidence"))
        .withColumn(
            "_stated",
            F.coalesce(as_string(raw_confidence), as_number_text(raw_confidence)),
        )
        .withColumns(columns)
        .drop("reply_text", "_answer", "_stated")
    )
