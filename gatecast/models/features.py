"""Label and feature column definitions for models."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import col

from gatecast.dictionary import CANDIDATE_FEATURES, FORBIDDEN_FIELDS, LABEL_COLUMN
from gatecast.functions.numbers import is_finite
from gatecast.operators.frames import all_of, all_not_null


@dataclass(frozen=True)
class Features:
    """A model's label, numeric features (used as is) and categorical features (one-hot encoded).

    Features must be listed explicitly, and columns that would cause target leakage are rejected.
    With ``optional_codes``, rows with a null category are kept, and the null is encoded as zeros.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    label: str = LABEL_COLUMN
    optional_codes: bool = False

    def __post_init__(self):
        leaky_cols = sorted(set(self.columns) & {self.label, *FORBIDDEN_FIELDS})
        if leaky_cols:
            raise ValueError(
                f"Not known at take-off, so not a feature: {', '.join(leaky_cols)}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def plus(
        self, numeric: tuple[str, ...] = (), categorical: tuple[str, ...] = ()
    ) -> "Features":
        numeric = self.numeric + numeric
        categorical = self.categorical + categorical
        return replace(self, numeric=numeric, categorical=categorical)

    def labelled(self) -> Column:
        return is_finite(col(self.label))

    def has_numbers(self) -> Column:
        return all_of(is_finite(col(column)) for column in self.numeric)

    def complete(self) -> Column:
        """Return a predicate for rows that have the label and all required features."""
        required_categoricals = () if self.optional_codes else self.categorical
        return (
            self.labelled() & self.has_numbers() & all_not_null(required_categoricals)
        )


NUMERIC_FEATURES = Features(("dep_delay", "taxi_out"))
AIRPORT_FEATURES = NUMERIC_FEATURES.plus(categorical=("origin", "dest"))
ALL_NUMERIC_FEATURES = Features(CANDIDATE_FEATURES)
