"""End-to-end job that turns raw CSV files into plot data for distance against arrival delay."""

from pyspark.sql import DataFrame, SparkSession

from gatecast.dictionary import LABEL_COLUMN
from gatecast.operators.prepare import cast_numeric, drop_leakage_columns
from gatecast.operators.scatter import (
    points,
    scatter_density,
    bootstrap_trend_band,
    fit_trend_line,
)
from gatecast.session import cached
from gatecast.sources.csv import CsvLines
from gatecast.storage.shared import workspace
from gatecast.storage.tables import overwrite_table

X, Y = LABEL_COLUMN, "distance"
MINUTES_PER_CELL, MILES_PER_CELL = 15, 100


def run_exploration_job(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Write the plot tables ``cloud``, ``band`` and ``line`` to ``out_dir`` and return the trend line.

    ``cloud`` holds flight counts per grid cell, and ``band`` is the trend line's 95% confidence
    band. Neither table grows with the number of flights.
    """
    with workspace(spark), cached(
        _extract_points(CsvLines.open(spark, path))
    ) as points_df:
        overwrite_table(
            scatter_density(points_df, X, Y, MINUTES_PER_CELL, MILES_PER_CELL),
            f"{out_dir}/cloud",
        )
        overwrite_table(
            bootstrap_trend_band(points_df, X, Y, "line_id"), f"{out_dir}/band"
        )
        return overwrite_table(fit_trend_line(points_df, X, Y), f"{out_dir}/line")


def _extract_points(csv: CsvLines) -> DataFrame:
    numeric_df = cast_numeric(
        drop_leakage_columns(csv.require([X, Y]).text()), {X: X, Y: Y}
    )
    return points(numeric_df.select("line_id", X, Y), X, Y)
