"""Exact rational arithmetic for means.

In floating point, 10.1 - 10.05 is slightly less than 0.05, and two equal differences between means
can differ in their last bit. Either error can change a top-ten ranking, so thresholds, rounding
and ranking use integer arithmetic, and floats are used only for display.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, concat, lit, struct, when

# Long division computes four digits per step, which avoids 64-bit overflow for denominators up to 9e14.
_SCALE_FACTOR = 10_000


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, discarding the remainder."""
    return call_function("div", dividend, divisor)


def to_hundredths(minutes: Column) -> Column:
    """Convert two-decimal minutes to integer hundredths for exact, cheap addition and division."""
    return (minutes * 100).cast("long")


def from_hundredths(hundredths: Column) -> Column:
    return (hundredths.cast("decimal(18,0)") * lit(Decimal("0.01"))).cast(
        "decimal(18,2)"
    )


@dataclass(frozen=True, eq=False)
class Ratio:
    """A fraction with a positive denominator. Both fields are null when the ratio is undefined."""

    numerator: Column
    denominator: Column

    @classmethod
    def of(cls, total_col: str, count_col: str) -> Ratio:
        """Build a ratio from two column names. The ratio is undefined when the count is zero."""
        is_defined = col(count_col) > 0
        return cls(when(is_defined, col(total_col)), when(is_defined, col(count_col)))

    def widened(self) -> Ratio:
        """Cast to 38-digit decimals so that subtraction does not overflow when both counts are in the billions."""
        return Ratio(
            self.numerator.cast("decimal(38,0)"), self.denominator.cast("decimal(38,0)")
        )

    def __sub__(self, other: Ratio) -> Ratio:
        return Ratio(
            self.numerator * other.denominator - other.numerator * self.denominator,
            self.denominator * other.denominator,
        )

    def __abs__(self) -> Ratio:
        return Ratio(F.abs(self.numerator), self.denominator)

    def __gt__(self, bound: int) -> Column:
        return self.numerator > self.denominator * bound

    def __lt__(self, bound: int) -> Column:
        return self.numerator < self.denominator * bound

    def value(self) -> Column:
        return self.numerator.cast("double") / self.denominator.cast("double")

    def tenths(self) -> Column:
        """Return the value in integer tenths, rounding half away from zero."""
        rounding_offset = when(self.numerator < 0, -self.denominator).otherwise(
            self.denominator
        )
        return integer_divide(
            self.numerator * 20 + rounding_offset, self.denominator * 2
        )

    def to_one_decimal(self) -> Column:
        return self.tenths() / 10.0

    def magnitude_text(self) -> Column:
        """Format the absolute value to one decimal place, such as ``2.5``."""
        tenths = abs(self).tenths()
        return concat(
            integer_divide(tenths, lit(10)).cast("string"),
            lit("."),
            (tenths % 10).cast("string"),
        )

    def signed_text(self) -> Column:
        """Format the value to one decimal place with the sign of the unrounded value, such as ``+0.0``."""
        return concat(when(self < 0, "-").otherwise("+"), self.magnitude_text())

    def sort_key(self) -> Column:
        """Return a sort and grouping key for the fraction, computed by long division to 24 decimal places.

        Equal fractions always share a key. Unequal ones get different keys as long as the product
        of their denominators is below 10**24. The key of an undefined ratio has null fields.
        """
        fields = [integer_divide(self.numerator, self.denominator).alias("whole")]
        remainder = self.numerator
        for field_name in ("places_1_to_12", "places_13_to_24"):
            digits = lit(0)
            for _ in range(3):
                remainder = remainder % self.denominator * _SCALE_FACTOR
                digits = digits * _SCALE_FACTOR + integer_divide(
                    remainder, self.denominator
                )
            fields.append(digits.alias(field_name))
        return struct(*fields)
