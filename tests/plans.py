"""Record the physical plan of every DataFrame a job writes or collects, not just the one it returns."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import wraps
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import get_physical_plan

# Spark propagates this local property to threads started by the job.
_PROPERTY = "tests.plan_recording"
_ANTIPATTERN_REGEX = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|windowspecdefinition\((?:specified|[^,]+ (?:ASC|DESC) )"

_recordings: dict[str, tuple[list[str], str]] = {}


@contextmanager
def recorded_plans(spark: SparkSession, mode: str = "simple") -> Iterator[list[str]]:
    recording_id = uuid4().hex
    _recordings[recording_id] = [], mode
    spark.sparkContext.setLocalProperty(_PROPERTY, recording_id)
    try:
        yield _recordings[recording_id][0]
    finally:
        del _recordings[recording_id]


def find_antipatterns(plans: Iterable[str]) -> list[str]:
    """Find Cartesian products, nested loop joins, unpartitioned windows and row-at-a-time Python UDFs in the plans."""
    return re.findall(_ANTIPATTERN_REGEX, "\n".join(plans))


def _with_plan_recording(action):
    @wraps(action)
    def wrapper(df: DataFrame, *args, **kwargs):
        recording = _recordings and _recordings.get(
            df.sparkSession.sparkContext.getLocalProperty(_PROPERTY)
        )
        if recording:
            plans, mode = recording
            plans.append(get_physical_plan(df, mode))
        return action(df, *args, **kwargs)

    return wrapper


DataFrame.collect = _with_plan_recording(DataFrame.collect)
DataFrame.toArrow = _with_plan_recording(DataFrame.toArrow)
DataFrame.write = property(_with_plan_recording(DataFrame.write.fget))
