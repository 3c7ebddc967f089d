"""Column expressions for cleaning measurements and detecting congestion."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in ``col_name`` with null."""
    return when(F.abs(col_name) < math.inf, col(col_name))


@dataclass(frozen=True)
class CongestionRule:
    """Congestion thresholds, requiring both low speed (km/h) and high occupancy (percent).

    Both thresholds are exclusive. Spark orders NaN above every number, so the predicates also
    exclude non-finite values, using simple comparisons that allow Parquet predicate pushdown.
    """

    speed_below: float = 30
    occupancy_above: float = 50

    def is_slow(self, speed_col: str = "average_speed") -> Column:
        """Check whether ``speed_col`` is finite and below the threshold; nulls propagate."""
        return (col(speed_col) > -math.inf) & (col(speed_col) < self.speed_below)

    def is_dense(self, occupancy_col: str = "occupancy_rate") -> Column:
        """Check whether ``occupancy_col`` is finite and above the threshold; nulls propagate."""
        return (col(occupancy_col) > self.occupancy_above) & (
            col(occupancy_col) < math.inf
        )

    def matches(
        self, speed_col: str = "average_speed", occupancy_col: str = "occupancy_rate"
    ) -> Column:
        """Check whether a row indicates congestion; the result is never null."""
        both_non_null = col(speed_col).isNotNull() & col(occupancy_col).isNotNull()
        return both_non_null & self.is_slow(speed_col) & self.is_dense(occupancy_col)


CONGESTION = CongestionRule()
