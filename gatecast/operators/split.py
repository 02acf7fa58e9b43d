"""Deterministic train/test splits that are reproducible on any cluster.

``randomSplit`` depends on the partitioning and sorts every partition. Here each row is assigned by
a hash of its key, so a split is a plain filter and is stable over time: current test rows never
appear in an older model's training data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json, when

from gatecast.dictionary import KEY_COLUMN
from gatecast.functions.hashing import percent_bucket

# The standard split. Changing either value moves rows between training and test.
SEED = 12345
TRAIN_PERCENT = 70

SPLIT_BUCKET = "split_bucket"
TUNING_BUCKET = "tuning_bucket"


def assign_buckets(
    df: DataFrame, key_col: str | None = KEY_COLUMN, seed: int = SEED
) -> DataFrame:
    """Add two independent hash buckets (0 to 99): one for the holdout split, one for tuning.

    Without a ``key_col`` the whole row is hashed, which keeps duplicate rows in the same split.
    """
    hash_key = col(key_col) if key_col else to_json(struct(*df.columns))
    return df.withColumns(
        {
            SPLIT_BUCKET: percent_bucket(hash_key, seed),
            TUNING_BUCKET: percent_bucket(hash_key, seed + 1),
        }
    )


def is_train_row(percent: int = TRAIN_PERCENT) -> Column:
    """Return true for training rows and false for test rows."""
    return col(SPLIT_BUCKET) < percent


def is_fit_row(percent: int = TRAIN_PERCENT) -> Column:
    """Return true for training rows used to fit candidate models and false for validation rows."""
    return col(TUNING_BUCKET) < percent


def train_test_split(
    df: DataFrame,
    key_col: str | None = KEY_COLUMN,
    percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets, both including the bucket columns."""
    bucketed_df = assign_buckets(df, key_col, seed)
    return bucketed_df.filter(is_train_row(percent)), bucketed_df.filter(
        ~is_train_row(percent)
    )


def add_split_labels(bucketed_df: DataFrame) -> DataFrame:
    """Replace the buckets with ``side`` (train, test) and ``tuning_side`` (fit, validate, null)."""
    split_labels = {
        "side": when(is_train_row(), "train").otherwise("test"),
        "tuning_side": when(
            is_train_row(), when(is_fit_row(), "fit").otherwise("validate")
        ),
    }
    return bucketed_df.withColumns(split_labels).drop(SPLIT_BUCKET, TUNING_BUCKET)
