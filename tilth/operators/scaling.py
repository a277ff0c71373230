"""Feature standardization (z-score scaling) for measures with different units."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, when

from tilth.functions.numbers import finite_or_null


@dataclass(frozen=True)
class Scaler:
    """Standard scaler that stores the mean and population standard deviation of each non-constant column."""

    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        stats = df.agg(
            *(
                array(
                    avg(name),
                    when(F.min(name) < F.max(name), finite_or_null(stddev_pop(name))),
                )
                for name in columns
            )
        ).first()
        return cls(
            {
                name: (mean, stddev)
                for name, (mean, stddev) in zip(columns, stats, strict=True)
                if stddev
            }
        )

    def vector(self) -> Column:
        """Return an array column of z-scores, or ``[0.0]`` for every row if all columns are constant."""
        z_scores = [
            (col(name) - mean) / stddev for name, (mean, stddev) in self.moments.items()
        ]
        return array(*z_scores or [lit(0.0)])
