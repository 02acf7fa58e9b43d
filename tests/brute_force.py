"""Single-node reference implementations of the linear models, using a dense design matrix."""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from gatecast.models.features import Features


def hash_buckets(seed: int, keys: Sequence) -> np.ndarray:
    digests = (hashlib.md5(f"{seed}:{key}".encode()).hexdigest() for key in keys)
    return np.array([int(digest[:8], 16) % 100 for digest in digests], dtype=int)


def with_buckets(df: pd.DataFrame, key: str) -> pd.DataFrame:
    return df.assign(
        outer=hash_buckets(12345, df[key]), inner=hash_buckets(12346, df[key])
    )


def read(data_dir: str, table: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pandas()


def read_labelled_flights(data_dir: str) -> pd.DataFrame:
    return with_buckets(
        read(data_dir, "flights").dropna(subset="arr_delay"), "flight_id"
    )


def complete(df: pd.DataFrame, features: Features) -> pd.DataFrame:
    return df.dropna(subset=[features.label, *features.columns])


def get_known_codes(df: pd.DataFrame, features: Features) -> dict[str, list[str]]:
    codes = {}
    for column in features.categorical:
        df = df.dropna(subset=column)
        codes[column] = sorted(set(df[column]))
    return codes


def filter_scorable(df: pd.DataFrame, features: Features, codes: dict) -> pd.DataFrame:
    df = complete(df, features)
    for column, known in codes.items():
        df = df[df[column].isin(known)]
    return df


def build_design_matrix(
    df: pd.DataFrame, features: Features, codes: dict
) -> np.ndarray:
    indicators = (
        df[column] == code for column, known in codes.items() for code in known
    )
    columns = [*(df[column] for column in features.numeric), *indicators]
    return np.column_stack(columns).astype(float)


class ReferenceModel(NamedTuple):
    features: Features
    codes: dict[str, list[str]]
    intercept: float
    slopes: np.ndarray
    sd: np.ndarray

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return (
            self.intercept
            + build_design_matrix(df, self.features, self.codes) @ self.slopes
        )

    def errors(self, df: pd.DataFrame) -> np.ndarray:
        return self.predict(df) - df[self.features.label].to_numpy()

    def rmse(self, df: pd.DataFrame) -> float:
        return float(np.sqrt(np.mean(self.errors(df) ** 2)))

    def accuracy(self, df: pd.DataFrame) -> tuple:
        return accuracy(df[self.features.label].to_numpy(), self.predict(df))

    def terms(self) -> dict[str, float]:
        indicators = (
            f"{column}={code}" for column, known in self.codes.items() for code in known
        )
        names = ["intercept", *self.features.numeric, *indicators]
        return dict(zip(names, [self.intercept, *self.slopes], strict=True))


def accuracy(label: np.ndarray, prediction: np.ndarray) -> tuple:
    mse = np.mean((prediction - label) ** 2)
    mae = np.mean(np.abs(prediction - label))
    explained_variance = np.mean((prediction - label.mean()) ** 2)
    return len(label), np.sqrt(mse), mae, 1 - mse / label.var(), explained_variance


def fit(
    df: pd.DataFrame,
    features: Features,
    reg_param: float = 0.1,
    fit_intercept: bool = True,
    penalty: str = "ridge",
) -> ReferenceModel:
    """Fit ridge by least squares on an augmented matrix, or lasso by coordinate descent."""
    codes = get_known_codes(df, features)
    df = complete(df, features)
    x = build_design_matrix(df, features, codes)
    y = df[features.label].to_numpy(float)
    x_offset = x.mean(axis=0) * fit_intercept
    y_offset = y.mean() * fit_intercept
    sd = x.std(axis=0)
    z = (x - x_offset)[:, sd > 0] / sd[sd > 0]
    target = y - y_offset
    if penalty == "ridge":
        l2_rows = np.sqrt(len(y) * reg_param / y.std()) * np.eye(z.shape[1])
        coefs = np.linalg.lstsq(
            np.vstack([z, l2_rows]), np.r_[target, np.zeros(len(l2_rows))]
        )[0]
    else:
        coefs = _coordinate_descent(z.T @ z / len(y), z.T @ target / len(y), reg_param)
    slopes = np.zeros(len(sd))
    slopes[sd > 0] = coefs / sd[sd > 0]
    return ReferenceModel(features, codes, y_offset - x_offset @ slopes, slopes, sd)


def _coordinate_descent(
    gram: np.ndarray, target: np.ndarray, reg_param: float
) -> np.ndarray:
    """Solve the lasso by cyclic coordinate descent.

    Full one-hot encodings are collinear, which slows convergence, so every 100th iteration
    extrapolates along the last step for as long as the objective improves.
    """

    def objective(coefs: np.ndarray) -> float:
        return (
            coefs @ gram @ coefs / 2 - target @ coefs + reg_param * np.abs(coefs).sum()
        )

    coefs = np.zeros(len(target))
    for iteration in range(100_000):
        prev_coefs = coefs.copy()
        for j in range(len(coefs)):
            rho = target[j] - gram[j] @ coefs + gram[j, j] * coefs[j]
            coefs[j] = np.sign(rho) * max(abs(rho) - reg_param, 0) / gram[j, j]
        if np.abs(coefs - prev_coefs).max() < 1e-10:
            return coefs
        step = coefs - prev_coefs
        while (
            iteration % 100 == 99 and objective(coefs + step) < objective(coefs) - 1e-12
        ):
            coefs, step = coefs + step, 2 * step
    raise AssertionError("coordinate descent did not converge")


def mean_baseline_mae(df: pd.DataFrame, features: Features, labels: pd.Series) -> float:
    """Return the MAE on ``labels`` of a baseline that always predicts the training mean."""
    return (
        (labels - complete(df[df.outer < 70], features)[features.label].mean())
        .abs()
        .mean()
    )
