"""Feature scaling: standardized inputs for the network, and unit-variance profiles for clustering."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.sql import array, double, with_expressions
from clickloom.runtime import collect_bounded, create_small_df
from clickloom.schemas import NUMERIC_INPUTS, PROFILE_MEASURES

# A standard deviation this small relative to the mean is floating-point error in a constant column.
_ROUNDING_TOLERANCE = 1e-13
_MAX_COLUMNS = 10_000
_SCHEMA = "input_name string, center double, spread double, row_count bigint"


@dataclass(frozen=True)
class Scaling:
    """Maps each column to ``(value - center) / spread``. ``row_count`` is the number of rows it was fitted on."""

    columns: tuple[str, ...]
    centers: tuple[float, ...]
    spreads: tuple[float, ...]
    row_count: int

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their scaled values."""
        scaled_exprs = {
            column: f"({column} - {double(center)}) / {double(spread)}"
            for column, center, spread in zip(self.columns, self.centers, self.spreads)
        }
        return with_expressions(df, **scaled_exprs)

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the Parquet table at ``path`` with one row per column."""
        records = (
            {
                "input_name": column,
                "center": center,
                "spread": spread,
                "row_count": self.row_count,
            }
            for column, center, spread in zip(self.columns, self.centers, self.spreads)
        )
        create_small_df(spark, records, _SCHEMA).write.parquet(path, mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaling":
        """Load saved scaling parameters."""
        saved = collect_bounded(
            spark.read.schema(_SCHEMA).parquet(path), _MAX_COLUMNS, "scaled columns"
        )
        columns, centers, spreads, row_counts = (
            tuple(values) for values in saved.to_pydict().values()
        )
        return cls(columns, centers, spreads, row_counts[0])


def fit_standardization(
    df: DataFrame, columns: Sequence[str] = NUMERIC_INPUTS
) -> Scaling:
    """Fit z-score scaling with the mean and population standard deviation. A constant column is divided by 1."""
    row_count, means, stddevs = _moments(df, columns, "stddev_pop")
    return Scaling(
        tuple(columns),
        tuple(means),
        tuple(stddev or 1.0 for stddev in stddevs),
        row_count,
    )


def fit_unit_variance(
    df: DataFrame, columns: Sequence[str] = PROFILE_MEASURES, centered: bool = False
) -> Scaling:
    """Fit scaling by the sample standard deviation, uncentered by default. A constant column has an infinite spread."""
    row_count, means, stddevs = _moments(df, columns, "stddev_samp")
    spreads = tuple(stddev or float("inf") for stddev in stddevs)
    return Scaling(
        tuple(columns),
        tuple(means) if centered else (0.0,) * len(columns),
        spreads,
        row_count,
    )


def _moments(
    df: DataFrame, columns: Sequence[str], stddev_function: str
) -> tuple[int, list[float], list[float]]:
    row_count, means, stddevs = df.selectExpr(
        "count(*)",
        array(f"coalesce(avg({column}), 0D)" for column in columns),
        array(f"coalesce({stddev_function}({column}), 0D)" for column in columns),
    ).first()
    return (
        row_count,
        means,
        [
            stddev if stddev > _ROUNDING_TOLERANCE * abs(mean) else 0.0
            for mean, stddev in zip(means, stddevs)
        ],
    )
