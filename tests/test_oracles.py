"""Jobs compared with DuckDB SQL that states their result over the same tables."""

from __future__ import annotations

import pytest

from rainline.plans import geography, locations, maintenance, prices, validation
from tests.conftest import assert_same

TABLES = ["coordinates", "weather_forecast", "daily_product_prices", "mapping_list", "address_sheet",
          "region_members", "gazetteer", "stations", "forecast_replies"]

CASES = [
    ("validate_tables", validation.validate_tables, validation.VALIDATE_TABLES_SQL),
    ("date_range_filter", prices.date_range_filter_job, prices.DATE_RANGE_FILTER_SQL),
    ("table_scan", prices.table_scan, prices.TABLE_SCAN_SQL),
    ("distinct_rows", prices.distinct_rows, prices.DISTINCT_ROWS_SQL),
    ("price_moves", prices.price_moves, prices.PRICE_MOVES_SQL),
    ("project_rename", prices.project_rename_job, prices.PROJECT_RENAME_SQL),
    ("lookup_map", prices.lookup_names, prices.LOOKUP_MAP_SQL),
    ("region_lookup", geography.region_lookup, geography.REGION_LOOKUP_SQL),
    ("geocode_join", geography.geocode_join, geography.GEOCODE_JOIN_SQL),
    ("nearest_point", geography.nearest_station_points, geography.NEAREST_POINT_SQL),
    ("max_id", geography.coordinates_max_id, geography.MAX_ID_SQL),
    ("continue_ids", geography.gazetteer_ids, geography.CONTINUE_IDS_SQL),
    ("forecast_data_quality", maintenance.forecast_data_quality, maintenance.FORECAST_DATA_QUALITY_SQL),
    ("latest_forecasts", maintenance.latest_forecasts, maintenance.LATEST_FORECASTS_SQL),
    ("ordered_top_n", maintenance.ordered_top_n, maintenance.ORDERED_TOP_N_SQL),
    ("retention_purge", maintenance.retention_purge, maintenance.RETENTION_PURGE_SQL),
    ("sql_source", locations.default_location_query, locations.LOCATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf, name, job, sql):
    assert_same(job(spark, sf), sql, sf, TABLES)


@pytest.mark.parametrize("name,job,sql", CASES[:9], ids=[c[0] for c in CASES[:9]])
def test_job_matches_sql_on_odd_rows(spark, data_root, name, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), sql, odd, TABLES)
