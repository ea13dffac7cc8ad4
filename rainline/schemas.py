"""Declared schemas of the raw inputs and of the tables the jobs maintain."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 numeric forecast measures, in the order the stored table keeps them.
DOUBLE_MEASURES = [
    "tc", "rh", "slp", "rain", "ws10m", "wd10m", "ws925", "wd925", "ws850", "wd850",
    "ws700", "wd700", "ws500", "wd500", "ws200", "wd200", "cloudlow", "cloudmed", "cloudhigh",
]
# All 20 measures: the doubles plus the integer weather condition code.
MEASURES = DOUBLE_MEASURES + ["cond"]


def _s(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STRING, LONG, INT, DOUBLE, BOOL = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, NTZ, DATE = T.TimestampType(), T.TimestampNTZType(), T.DateType()

MEASURE_FIELDS = [(m, DOUBLE) for m in DOUBLE_MEASURES] + [("cond", INT), ("wdfn", STRING)]
AUDIT_FIELDS = [("created_at", TS), ("updated_at", TS)]

COORDINATES = _s([
    ("id", LONG), ("latitude", DOUBLE), ("longitude", DOUBLE), ("location_name", STRING),
    ("is_active", BOOL), ("created_at", TS), ("updated_at", TS),
])

FORECAST_REPLIES = _s([
    ("reply_id", LONG), ("coordinate_id", LONG), ("plan", STRING), ("run_ts", TS),
    ("landed_at", TS), ("req_lat", STRING), ("req_lon", STRING), ("req_date", DATE),
    ("req_hour", INT), ("duration", INT), ("status", INT), ("content_type", STRING),
    ("attempts", INT), ("error", STRING), ("body", STRING),
])

# Stored hourly forecasts, keyed (coordinate_id, forecast_datetime).
WEATHER_FORECAST = _s([("coordinate_id", LONG), ("forecast_datetime", TS)] + MEASURE_FIELDS + AUDIT_FIELDS)
HOURLY_KEY = ["coordinate_id", "forecast_datetime"]

# Stored 10-day forecasts, keyed (coordinate_id, forecast_date).
WEATHER_FORECAST_10DAYS = _s([("coordinate_id", LONG), ("forecast_date", DATE)] + MEASURE_FIELDS + AUDIT_FIELDS)
DAILY_KEY = ["coordinate_id", "forecast_date"]

# Stand-in "current" table fed from the hourly load, keyed (coordinate_id, observation_datetime).
FORECAST_AS_CURRENT = _s([("coordinate_id", LONG), ("observation_datetime", TS)] + MEASURE_FIELDS + AUDIT_FIELDS)
CURRENT_KEY = ["coordinate_id", "observation_datetime"]

OBSERVATION_REPLIES = _s([
    ("reply_id", LONG), ("fetched_at", TS), ("content_type", STRING), ("body", STRING),
])

# Numeric observation fields: payload name -> column name.
OBSERVATION_NUMBERS = [
    ("MeanSeaLevelPressure", "slp"), ("Temperature", "tc"), ("MaxTemperature", "max_tc"),
    ("MinTemperature", "min_tc"), ("RelativeHumidity", "rh"), ("WindDirection", "wd10m"),
    ("WindSpeed", "ws10m"), ("Rainfall", "rain"),
]

PARSED_OBSERVATIONS = _s(
    [("reply_id", LONG), ("station_pos", INT), ("obs_pos", INT), ("station_name_th", STRING),
     ("province", STRING), ("date", STRING)]
    + [(c, DOUBLE) for _, c in OBSERVATION_NUMBERS]
)

WEATHER_CURRENT = _s(
    [("station_name_th", STRING), ("province", STRING), ("observation_time", TS)]
    + [(c, DOUBLE) for _, c in OBSERVATION_NUMBERS]
)
CURRENT_OBSERVATION_KEY = ["station_name_th", "observation_time"]

STATIONS = _s([(c, STRING) for c in [
    "StationID", "WmoCode", "StationNameThai", "StationNameEnglish", "StationType", "ZipCode",
    "Latitude", "Longitude", "HeightAboveMSL", "Province",
]])

ADDRESS_SHEET = _s([
    ("row_no", LONG), ("province", STRING), ("province_thai", STRING), ("district", STRING),
    ("district_thai", STRING), ("subdistrict", STRING), ("subdistrict_thai", STRING),
    ("postal_code", STRING), ("latitude", DOUBLE), ("longitude", DOUBLE),
])

REGION_MEMBERS = _s([(c, STRING) for c in ["region_id", "region_name_en", "region_name_th", "province_name"]])

GAZETTEER = _s([
    ("place_id", LONG), ("query", STRING), ("latitude", DOUBLE), ("longitude", DOUBLE), ("importance", DOUBLE),
])

GRID_FILES = _s([("file_id", LONG), ("path", STRING), ("body", STRING)])

DAILY_PRODUCT_PRICES = _s(
    [("date_time", NTZ)]
    + [(c, STRING) for c in [
        "country_code", "category_id", "category_name", "category_name_en", "price_type",
        "price_type_en", "product_id", "product_name", "product_name_en", "currency_code",
        "unit_id", "unit_name", "unit_name_en",
    ]]
    + [("min_price", DOUBLE), ("max_price", DOUBLE), ("avg_price", DOUBLE)]
)

MAPPING_LIST = _s([(c, STRING) for c in [
    "id", "name_th", "app_name_th", "name_en", "app_name_en", "group_type_th", "group_type_en",
    "category_th", "category_en", "unit_th", "unit_en",
]])

PRODUCTS = _s(
    [(c, STRING) for c in [
        "id", "name_th", "name_en", "group_name", "group_name_en", "category_name",
        "category_name_en", "product_desc_en", "product_desc_th",
    ]]
    + [("created_datetime", NTZ), ("updated_datetime", NTZ)]
)

PRODUCTS_PRICE = _s([
    ("id", LONG), ("product_id", STRING), ("date", NTZ), ("price_max", DOUBLE), ("price_min", DOUBLE),
    ("unit_th", STRING), ("unit", STRING), ("created_datetime", NTZ), ("updated_datetime", NTZ),
])

# Input tables by file name, for reading with a declared schema.
INPUT_TABLES = {
    "coordinates": COORDINATES,
    "forecast_replies": FORECAST_REPLIES,
    "weather_forecast": WEATHER_FORECAST,
    "observation_replies": OBSERVATION_REPLIES,
    "stations": STATIONS,
    "address_sheet": ADDRESS_SHEET,
    "region_members": REGION_MEMBERS,
    "gazetteer": GAZETTEER,
    "grid_files": GRID_FILES,
    "daily_product_prices": DAILY_PRODUCT_PRICES,
    "mapping_list": MAPPING_LIST,
}
