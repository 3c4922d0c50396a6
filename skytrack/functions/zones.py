"""Time-zone names to continents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZONE_NAME_PATH = "airport.pluginData.details.timezone.name"


def continent_of_zone(zone_name: Column) -> Column:
    """The area of a zone name: the text before its first '/'.

    A name without '/' is its own area, so 'UTC' stays 'UTC'; 'America'
    covers both Americas and 'Indian' is an area of its own.
    """
    return F.substring_index(zone_name, "/", 1)
