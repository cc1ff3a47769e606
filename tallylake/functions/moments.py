"""Mean and standard deviation of amounts, computed from exact sums.

Count, sum and sum of squares accumulate without rounding error, so statistics derived from them are
independent of row order and partitioning and can be merged across groups, and the standard
deviation of equal amounts is exactly 0. Spark's built-in `stddev` accumulates in floating point and
gives none of these guarantees.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.money import cents, from_hundredths, rounded_mean, total
from tallylake.schemas import MONEY, MONEY_TOTAL


def squared_cents(amount: str = "amount") -> Column:
    """Return the exact square of an amount in cents."""
    amount_cents = cents(amount).cast("decimal(12,0)")
    return amount_cents * amount_cents


@dataclass(frozen=True)
class Moments:
    """The count, sum and sum of `squared_cents` for a group of amounts."""

    count: Column
    total: Column
    squares: Column

    @classmethod
    def of(cls, amount: str = "amount") -> Moments:
        """Build moments as aggregate expressions over an amount column."""
        return cls(F.count(amount), total(amount), F.sum(squared_cents(amount)))

    @classmethod
    def stored(
        cls, count_column: str, total_column: str, squares_column: str
    ) -> Moments:
        """Build moments from three pre-aggregated columns."""
        return cls(
            F.col(count_column),
            F.col(total_column).cast(MONEY_TOTAL),
            F.col(squares_column),
        )

    @cached_property
    def mean(self) -> Column:
        """The unrounded mean; null if there are no amounts."""
        return F.try_divide(self.total.cast("double"), self.count)

    @cached_property
    def stddev(self) -> Column:
        """The unrounded sample standard deviation; null for fewer than two amounts."""
        return self._stddev_cents / 100

    @cached_property
    def rounded_mean(self) -> Column:
        """The mean, rounded to cents."""
        return rounded_mean(self.total, self.count)

    @cached_property
    def rounded_stddev(self) -> Column:
        """The sample standard deviation, rounded to cents."""
        return from_hundredths(F.floor(self._stddev_cents + 0.5)).cast(MONEY)

    @cached_property
    def mean_cents(self) -> Column:
        """The mean in cents, for comparison with `limit_cents`."""
        return F.try_divide(self._total_cents.cast("double"), self.count)

    def limit_cents(self, num_stddevs: float) -> Column:
        """Return mean + `num_stddevs` * stddev in cents, or null for fewer than two amounts.

        Dividing by the count last keeps an amount that lies exactly on the limit from exceeding it.
        """
        scaled_margin = F.sqrt(
            self._scatter * num_stddevs**2 * self.count / (self.count - 1)
        )
        return F.when(
            self.count > 1,
            (self._total_cents.cast("double") + scaled_margin) / self.count,
        )

    @cached_property
    def _total_cents(self) -> Column:
        return (self.total * 100).cast("decimal(22,0)")

    @cached_property
    def _stddev_cents(self) -> Column:
        denominator = self.count.cast("double") * (self.count - 1)
        return F.when(self.count > 1, F.sqrt(self._scatter / denominator))

    @cached_property
    def _scatter(self) -> Column:
        """count * squares - total ** 2: exact up to 38 digits, with a floating-point fallback."""
        total_cents = self._total_cents
        exact = F.try_multiply(self.count, self.squares) - F.try_multiply(
            total_cents, total_cents
        )
        approximate = self.count * self.squares.cast("double") - F.pow(total_cents, 2)
        return F.coalesce(exact.cast("double"), F.greatest(approximate, F.lit(0.0)))
