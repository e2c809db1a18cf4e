"""Sensor families and the quantities they measure.

These definitions drive validation, encoding and storage.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """A measured quantity and its physically plausible range."""

    name: str
    low: float
    high: float

    def is_plausible(self) -> Column:
        """Check that the value is within the inclusive range. Returns false for NaN and null for null."""
        return F.expr(f"{self.name} >= {self.low} AND {self.name} <= {self.high}")

    def if_plausible(self) -> Column:
        """Replace implausible values with null so that aggregations ignore them."""
        return F.when(self.is_plausible(), F.col(self.name))


@dataclass(frozen=True)
class Family:
    """A sensor type whose payloads have the format ``id,<measures>,time``.

    If ``device_clock`` is set, event time comes from the payload. Otherwise it comes
    from the record timestamp, and the last field is only checked for presence.
    """

    topic: str
    sensor_type: str
    measures: tuple[Measure, ...]
    device_clock: bool

    @property
    def measure_names(self) -> list[str]:
        return [measure.name for measure in self.measures]

    @property
    def reading_columns(self) -> list[str]:
        return ["sensor_id", "event_time", *self.measure_names]

    @property
    def field_count(self) -> int:
        return len(self.measures) + 2

    @property
    def raw_table(self) -> str:
        return f"raw_{self.topic}_zone"

    @property
    def merge_table(self) -> str:
        return f"{self.topic}_zone_merge"

    def by_device_clock(self) -> "Family":
        """Return a copy that takes event time from the payload, for jobs that analyse the device clock."""
        return replace(self, device_clock=True)


TEMPERATURE = Measure("temperature", -40, 60)
HUMIDITY = Measure("humidity", 0, 100)
CO2 = Measure("co2", 0, 10_000)
SOIL_MOISTURE = Measure("soil_moisture", 0, 100)
MEASURES = (TEMPERATURE, HUMIDITY, CO2, SOIL_MOISTURE)
MEASURE_NAMES = tuple(measure.name for measure in MEASURES)

CLIMATE = Family(
    "temperature_humidity",
    "TemperatureHumidity",
    (TEMPERATURE, HUMIDITY),
    device_clock=False,
)
GAS = Family("co2", "CO2", (CO2,), device_clock=True)
SOIL = Family("soil_moisture", "SoilMoisture", (SOIL_MOISTURE,), device_clock=True)
FAMILIES = (CLIMATE, GAS, SOIL)

# Volumetric water content, in percent, below which soil is considered dry.
DRY_SOIL_THRESHOLD = 20


def get_family_by_topic(topic: str) -> Family:
    for family in FAMILIES:
        if family.topic == topic:
            return family
    raise ValueError(
        f"the topic must be one of {[family.topic for family in FAMILIES]}, not {topic!r}"
    )
