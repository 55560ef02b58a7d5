"""Validation, comparison and unit conversion of measurement values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MASS_UNIT = "ug/m3"
MASS_UNIT_SPELLINGS = (MASS_UNIT, "µg/m³")

# Micrograms per cubic metre in one part per billion of each gas, at 25 °C and one atmosphere.
UGM3_PER_PPB = {"no2": 1.88, "o3": 1.96, "so2": 2.62, "co": 1.145}


def is_finite_non_negative(value: Column) -> Column:
    """Return whether a value is finite and non-negative. Spark sorts NaN above infinity."""
    return value.isNotNull() & (value >= 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null, since JSON cannot represent them."""
    return F.when(F.abs(value) < math.inf, value)


def round_for_comparison(mean: Column | str) -> Column:
    """Round a mean to six decimals so that summation order does not affect comparisons."""
    return F.round(mean, 6)


def canonical_parameter(parameter: Column) -> Column:
    """Normalise a pollutant name: `PM2.5` becomes `pm25`."""
    return F.replace(F.lower(parameter), F.lit("."))


def ugm3_factor(parameter: Column, unit: Column) -> Column:
    """Return the conversion factor to micrograms per cubic metre, or null if there is none."""
    ppb_factor = F.coalesce(
        *[F.when(parameter == gas, factor) for gas, factor in UGM3_PER_PPB.items()]
    )
    return (
        F.when(unit.isin(*MASS_UNIT_SPELLINGS), 1.0)
        .when(unit == "ppb", ppb_factor)
        .when(unit == "ppm", ppb_factor * 1000)
    )


def magnitude_bin(value: Column, bins_per_doubling: int) -> Column:
    """Map a finite value to a monotonic log-scale bin index, with narrower bins near zero."""
    return F.floor(F.signum(value) * F.log2(1 + F.abs(value)) * bins_per_doubling)


def desc_nulls_last_key(value: Column) -> Column:
    """Build a descending, nulls-last sort key for use with `min` and `min_by`."""
    return F.struct(value.isNull().alias("missing"), (-value).alias("negated"))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Floor-divide exactly; `/` casts to double, which cannot represent all 64-bit integers."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
