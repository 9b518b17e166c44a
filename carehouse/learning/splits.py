"""Deterministic train/test split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def holdout_split(id_col: str) -> Column:
    """Assign IDs divisible by 5 to the test split, so that assignments stay stable as the table grows."""
    return F.when(F.col(id_col) % 5 == 0, TEST).otherwise(TRAIN)
