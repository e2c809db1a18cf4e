"""Psychrometric formulas. Temperature is in degrees Celsius and relative humidity in percent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the Magnus-Tetens approximation of saturation vapour pressure over water.
_MAGNUS_COEFFICIENT = 17.27
_MAGNUS_OFFSET_C = 237.3
_PRESSURE_AT_ZERO_KPA = 0.6108


def _magnus_exponent(temperature: Column) -> Column:
    return _MAGNUS_COEFFICIENT * temperature / (temperature + _MAGNUS_OFFSET_C)


def dew_point(temperature: Column, humidity: Column) -> Column:
    """Compute the dew point, the temperature at which the air becomes saturated."""
    gamma = _magnus_exponent(temperature) + F.log(humidity / 100)
    return _MAGNUS_OFFSET_C * gamma / (_MAGNUS_COEFFICIENT - gamma)


def vapour_pressure_deficit(temperature: Column, humidity: Column) -> Column:
    """Compute the difference between saturation and actual vapour pressure, in kPa."""
    return (
        _PRESSURE_AT_ZERO_KPA
        * F.exp(_magnus_exponent(temperature))
        * (1 - humidity / 100)
    )
