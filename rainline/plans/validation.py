"""Checking stored tables against the rules that their schema declares."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainline.operators.constraints import Rule, broken_rules, rule_counts
from rainline.operators.store import write_report
from rainline.sources.tables import read_table

# Longest texts, in characters, that the mapping list may hold.
MAPPING_LENGTHS = {"id": 50, "name_th": 255, "app_name_th": 255, "name_en": 128, "app_name_en": 128, "group_type_th": 255, "group_type_en": 255,
                   "category_th": 255, "category_en": 255, "unit_th": 50, "unit_en": 50}


def table_rules(locations: DataFrame) -> dict[str, list[Rule]]:
    """The declared rules of each table; ``locations`` are the forecast locations."""
    known = locations.select("id")
    return {
        "coordinates": [*[Rule("not_null", (c,)) for c in ("id", "latitude", "longitude")], Rule("unique", ("id",)), Rule("length", ("location_name",), high=255)],
        "weather_forecast": [Rule("not_null", ("coordinate_id",)), Rule("not_null", ("forecast_datetime",)), Rule("unique", ("coordinate_id", "forecast_datetime")),
                             Rule("reference", ("coordinate_id",), parent=known), Rule("length", ("wdfn",), high=50)],
        "forecast_replies": [Rule("reference", ("coordinate_id",), parent=known), Rule("range", ("req_hour",), 0, 23)],
        "daily_product_prices": [Rule("unique", ("date_time", "product_id"))],
        "mapping_list": [Rule("not_null", ("id",)), Rule("unique", ("id",)), *[Rule("length", (c,), high=n) for c, n in MAPPING_LENGTHS.items()]],
    }


def validate_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of each table break each of its rules. The rows themselves are stored
    as a table of their own for each table, with the rules that they break."""
    counts = []
    for name, rules in table_rules(read_table(spark, tables_dir, "coordinates")).items():
        broken = broken_rules(read_table(spark, tables_dir, name), rules)
        names = F.array(*[F.lit(f"{r.kind} {r.column_name}") for r in rules])
        kept = write_report(spark, broken.withColumn("rules", F.transform("broken", lambda at: names[at])), f"broken_{name}")
        counts.append(rule_counts(kept, rules).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, counts)


def _counted(table: str, rule: str, column: str, condition: str) -> str:
    return f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, count(*) FILTER (WHERE {condition}) AS n_bad FROM {table}"


def _repeated(table: str, *key: str) -> str:
    present = " AND ".join(f"{k} IS NOT NULL" for k in key)
    return (f"SELECT '{table}', 'unique', '{'+'.join(key)}', coalesce(sum(n), 0)::BIGINT FROM "
            f"(SELECT count(*) AS n FROM {table} WHERE {present} GROUP BY {', '.join(key)} HAVING count(*) > 1)")


_UNKNOWN = "coordinate_id IS NOT NULL AND coordinate_id NOT IN (SELECT id FROM coordinates WHERE id IS NOT NULL)"
VALIDATE_TABLES_SQL = " UNION ALL ".join([
    *[_counted("coordinates", "not_null", c, f"{c} IS NULL") for c in ("id", "latitude", "longitude")],
    *[_counted("weather_forecast", "not_null", c, f"{c} IS NULL") for c in ("coordinate_id", "forecast_datetime")],
    _counted("mapping_list", "not_null", "id", "id IS NULL"),
    _repeated("coordinates", "id"), _repeated("weather_forecast", "coordinate_id", "forecast_datetime"),
    _repeated("daily_product_prices", "date_time", "product_id"), _repeated("mapping_list", "id"),
    _counted("weather_forecast", "reference", "coordinate_id", _UNKNOWN), _counted("forecast_replies", "reference", "coordinate_id", _UNKNOWN),
    _counted("forecast_replies", "range", "req_hour", "req_hour NOT BETWEEN 0 AND 23"),
    _counted("coordinates", "length", "location_name", "length(location_name) > 255"), _counted("weather_forecast", "length", "wdfn", "length(wdfn) > 50"),
    *[_counted("mapping_list", "length", c, f"length({c}) > {n}") for c, n in MAPPING_LENGTHS.items()]])
