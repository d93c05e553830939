"""Declared schemas of the observation feed, the site list and landing lines.

Reading with a declared schema avoids an inference pass over the data and
keeps types stable across files (a zone abbreviation such as ``0530`` stays
text).
"""

from pyspark.sql import types as T

# The sixteen numeric measures of a daily observation, in feed order.
MEASURES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "apparent_temperature_max",
    "apparent_temperature_min",
    "apparent_temperature_mean",
    "daylight_duration",
    "sunshine_duration",
    "precipitation_sum",
    "rain_sum",
    "precipitation_hours",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "wind_direction_10m_dominant",
    "shortwave_radiation_sum",
    "et0_fao_evapotranspiration",
]

OBSERVATIONS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("record_date", T.StringType()),
        T.StructField("weather_code", T.IntegerType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("sunrise", T.StringType()),
        T.StructField("sunset", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# The observation file layout: the feed's columns without ingested_at.
OBSERVATIONS_CSV = T.StructType([f for f in OBSERVATIONS.fields if f.name != "ingested_at"])

SITES = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("utc_offset_seconds", T.IntegerType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("timezone_abbreviation", T.StringType()),
        T.StructField("city_name", T.StringType()),
    ]
)

LANDING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LANDING_FILES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampType())])

# Columns of a landing weather file, in order (the feed without ingested_at).
WEATHER_FILE_COLUMNS = [f.name for f in OBSERVATIONS.fields if f.name != "ingested_at"]
SITE_FILE_COLUMNS = [f.name for f in SITES.fields]
