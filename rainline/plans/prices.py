"""Market prices: replication by date range, bilingual products and daily price tables.

Prices are read once with the date range pushed into the scan; the mapping list is a
fixed-size table, so every translation is a broadcast lookup reduced to one row per
key beforehand (the highest mapping id wins, a NULL value included).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from rainline.config import RunClock, new_run_dir, table_path
from rainline.functions.text import strip_ws, unit_short
from rainline.operators import merge
from rainline.operators.ids import continue_ids
from rainline.operators.lookup import lookup_map, lookup_table
from rainline.operators.shaping import between_dates, date_range_filter, project_rename
from rainline.operators.store import overwrite_table as overwrite_stored, read_back, read_csv, write_report, write_table
from rainline.schemas import DAILY_PRODUCT_PRICES, MAPPING_LIST, PRODUCTS, PRODUCTS_PRICE
from rainline.sources.tables import read_table, table_scan as scan_table

RANGE_START, RANGE_END = "2025-12-01", "2025-12-31"
RUN_CLOCK = RunClock.at_local("2026-04-01 08:00:00")


def prices_in_range(spark: SparkSession, tables_dir: str, start: str | None = RANGE_START,
                    end: str | None = RANGE_END, column: str = "date_time") -> DataFrame:
    return date_range_filter(read_table(spark, tables_dir, "daily_product_prices"), column, start, end)


def date_range_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices with ``date_time`` between the range bounds, both at midnight."""
    return prices_in_range(spark, tables_dir)


DATE_RANGE_FILTER_SQL = """
SELECT * FROM daily_product_prices
WHERE date_time >= TIMESTAMP '2025-12-01 00:00:00' AND date_time <= TIMESTAMP '2025-12-31 00:00:00'
"""


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the price table for rows whose English price type is 'Retail'."""
    return scan_table(spark, table_path(tables_dir, "daily_product_prices"), DAILY_PRODUCT_PRICES,
                      F.col("price_type_en") == F.lit("Retail"))


TABLE_SCAN_SQL = "SELECT * FROM daily_product_prices WHERE price_type_en = 'Retail'"

PRODUCT_COLS = ["category_name", "price_type", "product_id", "product_name"]


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product combinations over the whole price table."""
    return read_table(spark, tables_dir, "daily_product_prices").select(*PRODUCT_COLS).distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT category_name, price_type, product_id, product_name FROM daily_product_prices"

PRODUCT_RENAMES = [("category_name", "group_name"), ("price_type", "category_name"),
                   ("product_id", "id"), ("product_name", "name_th")]
DESCRIPTION_COLS = [("product_desc_en", "string"), ("product_desc_th", "string")]


def project_rename_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price rows renamed all at once into product columns, plus empty descriptions."""
    prices = read_table(spark, tables_dir, "daily_product_prices")
    return project_rename(prices, PRODUCT_RENAMES, DESCRIPTION_COLS)


PROJECT_RENAME_SQL = """
SELECT category_name AS group_name, price_type AS category_name, product_id AS id,
       product_name AS name_th, NULL::VARCHAR AS product_desc_en, NULL::VARCHAR AS product_desc_th
FROM daily_product_prices
"""


def lookup_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price row with the English product name from the mapping list."""
    prices = read_table(spark, tables_dir, "daily_product_prices").select("product_id", "date_time", "product_name")
    mapping = read_table(spark, tables_dir, "mapping_list")
    return lookup_map(prices, "product_name", mapping, "name_th", "name_en", "id", "name_en", broadcast=True)


LOOKUP_MAP_SQL = """
WITH m AS (SELECT name_th, arg_max_null(name_en, id) AS name_en FROM mapping_list WHERE name_th IS NOT NULL GROUP BY name_th)
SELECT p.product_id, p.date_time, p.product_name, m.name_en
FROM daily_product_prices p LEFT JOIN m ON m.name_th = p.product_name
"""


def unit_short_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = read_table(spark, tables_dir, "mapping_list")
    return m.select("id", unit_short(F.col("unit_th")).alias("unit_short"))


def english_unit(df: DataFrame, mapping: DataFrame, unit_col: str, currency_col: str, unit_en_col: str,
                 out: str = "unit", fallback: bool = True) -> DataFrame:
    """Add the English unit: ``unit_en`` of the highest-id mapping row whose shortened
    unit equals ``unit_col`` exactly; a unit no mapping row matches becomes
    ``currency/unit_name_en`` (NULL if either part is NULL). ``fallback=False`` leaves
    misses NULL. The mapping is fixed-size and broadcast."""
    keyed = mapping.select(unit_short(F.col("unit_th")).alias("__short"), "unit_en", "id")
    table = lookup_table(keyed, "__short", "unit_en", "id", "__uk", "__uv").withColumn("__hit", F.lit(True))
    j = df.join(F.broadcast(table), on=F.col(unit_col) == F.col("__uk"), how="left")
    value = F.col("__uv")
    if fallback:
        value = F.when(F.col("__hit"), F.col("__uv")).otherwise(
            F.concat(F.col(currency_col), F.lit("/"), F.col(unit_en_col)))
    return j.withColumn(out, value).drop("__uk", "__uv", "__hit")


def unit_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    prices = read_table(spark, tables_dir, "daily_product_prices")
    units = prices.select("unit_name", "currency_code", "unit_name_en").distinct()
    return english_unit(units, read_table(spark, tables_dir, "mapping_list"), "unit_name", "currency_code", "unit_name_en")


def derive_products(prices: DataFrame, mapping: DataFrame, run: RunClock = RUN_CLOCK) -> DataFrame:
    """Bilingual product rows from in-range prices: distinct combinations, renamed at once,
    translated through the mapping list, stamped, one row per product id."""
    combos = project_rename(prices.select(*PRODUCT_COLS).distinct(), PRODUCT_RENAMES, DESCRIPTION_COLS)
    t = lookup_map(combos, "name_th", mapping, "name_th", "name_en", "id", "name_en", broadcast=True)
    t = lookup_map(t, "group_name", mapping, "group_type_th", "group_type_en", "id", "group_name_en", broadcast=True)
    t = lookup_map(t, "category_name", mapping, "category_th", "category_en", "id", "category_name_en", broadcast=True)
    stamp = run.local_ntz_col()
    t = t.withColumns({"created_datetime": stamp, "updated_datetime": stamp})
    return t.select(*[F.col(f.name).cast(f.dataType) for f in PRODUCTS.fields])


# Price columns that the mapping list translates, with its Thai and English columns.
TRANSLATED = (("product_name", "name_th", "name_en"), ("category_name", "group_type_th", "group_type_en"), ("price_type", "category_th", "category_en"))


def untranslated(prices: DataFrame, mapping: DataFrame) -> DataFrame:
    """The names in prices that the mapping list does not translate, each with the mapping
    text of its field that takes the fewest edits to match.

    Prices are counted per distinct name first. The mapping list is of fixed size: it is
    broadcast, and each name is compared with its field's texts.
    """
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c, _, _ in TRANSLATED])).alias("name")
    found = (prices.select("date_time", named).where("name.value is not null").groupBy("name.field", "name.value")
             .agg(F.count("*").alias("n_rows"), F.max(F.to_date("date_time")).alias("last_date")))
    texts = reduce(DataFrame.union, (lookup_table(mapping, th, en, "id", "text", "text_en").select(F.lit(c).alias("field"), "text", "text_en") for c, th, en in TRANSLATED))
    texts = texts.where("text_en is not null")
    gaps = found.join(F.broadcast(texts), (found["field"] == texts["field"]) & (found["value"] == texts["text"]), "left_anti")
    lists = texts.groupBy("field").agg(F.collect_list(F.struct("text", "text_en", strip_ws(F.col("text")).alias("bare"))).alias("texts"))
    near = F.array_min(F.transform("texts", lambda t: F.struct(F.levenshtein("bare", t["bare"]).alias("distance"), t["text"].alias("text"), t["text_en"].alias("text_en"))))
    return (gaps.withColumn("bare", strip_ws(F.col("value"))).join(F.broadcast(lists), "field", "left").withColumn("near", near)
            .select("field", "value", "n_rows", "last_date", F.col("near.text").alias("suggestion"), F.col("near.text_en").alias("suggestion_en"), "near.distance"))


def mapping_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product, group and category names of all prices that lack an English name."""
    return untranslated(read_table(spark, tables_dir, "daily_product_prices"), read_table(spark, tables_dir, "mapping_list"))


def products_state(spark: SparkSession, tables_dir: str, target: DataFrame | None = None) -> DataFrame:
    prices = prices_in_range(spark, tables_dir)
    mapping = read_table(spark, tables_dir, "mapping_list")
    batch = derive_products(prices, mapping)
    target = target if target is not None else spark.createDataFrame([], PRODUCTS)
    # Among combinations sharing an id, the greatest (name_th, group_name, category_name) wins.
    return merge.upsert(target, batch, ["id"], ["name_th", "group_name", "category_name"])


def products_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product table upserted on id from prices in range and the mapping list."""
    state = products_state(spark, tables_dir)
    path = new_run_dir(spark, "products")
    write_table(state, path)
    return read_back(spark, path, PRODUCTS)


def overwrite_products(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Replace the products table at ``path`` with freshly derived product rows."""
    state = products_state(spark, tables_dir)
    return overwrite_stored(spark, state, path, PRODUCTS)


PRICE_COLS = ["date_time", "product_id", "max_price", "min_price", "unit_name", "currency_code", "unit_name_en"]


def derive_product_prices(prices: DataFrame, mapping: DataFrame, stored: DataFrame,
                          run: RunClock = RUN_CLOCK) -> DataFrame:
    """Distinct daily min/max prices with an English unit, ids continuing after the
    stored maximum in the order of the seven source columns (ascending, NULLs first)."""
    d = prices.select(*PRICE_COLS).distinct()
    d = english_unit(d, mapping, "unit_name", "currency_code", "unit_name_en")
    d = continue_ids(d, stored, PRICE_COLS, id_col="id")
    stamp = run.local_ntz_col()
    return d.select(
        F.col("id"), F.col("product_id"), F.col("date_time").alias("date"), F.col("max_price").alias("price_max"),
        F.col("min_price").alias("price_min"), F.col("unit_name").alias("unit_th"), F.col("unit"),
        stamp.alias("created_datetime"), stamp.alias("updated_datetime"),
    )


def product_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily product prices in range, numbered and upserted on (product_id, date) into an
    empty target: per key the last row in id order stays; NULL product ids all stay."""
    target = spark.createDataFrame([], PRODUCTS_PRICE)
    batch = derive_product_prices(prices_in_range(spark, tables_dir), read_table(spark, tables_dir, "mapping_list"), target)
    state = merge.upsert(target, batch, ["product_id", "date"], ["id"])
    path = new_run_dir(spark, "products_price")
    write_table(state, path)
    return read_back(spark, path, PRODUCTS_PRICE)


def replicate(source: DataFrame, replica: DataFrame, key: list[str]) -> DataFrame:
    """Upsert a source copy into a replica on ``key``; of rows sharing a key the greatest
    in ``PRICE_COLS``, then in all other columns, stays. Source deletes are not propagated."""
    order = PRICE_COLS + [c for c in source.columns if c not in PRICE_COLS]
    return merge.upsert(replica, source, key, order)


def replicate_gold_prices(spark: SparkSession, tables_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Copy in-range price rows into an initially empty replica upserted on
    (date_time, product_id); the range is pushed into the source scan."""
    cond = between_dates("date_time", start, end)
    source = scan_table(spark, table_path(tables_dir, "daily_product_prices"), DAILY_PRODUCT_PRICES, cond)
    replica = spark.createDataFrame([], DAILY_PRODUCT_PRICES)
    state = replicate(source, replica, ["date_time", "product_id"])
    path = new_run_dir(spark, "daily_product_prices_replica")
    write_table(state, path)
    return read_back(spark, path, DAILY_PRODUCT_PRICES)


def load_mapping_csv(spark: SparkSession, csv_path: str, target: DataFrame | None = None) -> DataFrame:
    """Upsert a headed mapping CSV (read with the declared 11-text-column schema) into
    the mapping table on id and store it; an id repeated in the file takes its later line.
    An absent target is created."""
    rows = read_csv(spark, csv_path, MAPPING_LIST)
    rows = rows.withColumn("__line", F.monotonically_increasing_id())
    target = target if target is not None else spark.createDataFrame([], MAPPING_LIST)
    return _stored(merge.upsert(target, rows, ["id"], ["__line"]), "mapping_list", MAPPING_LIST)


def _stored(state: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    path = new_run_dir(state.sparkSession, name)
    write_table(state, path)
    return read_back(state.sparkSession, path, schema)


@dataclass
class Market:
    """The market job's stored tables; all are absent before the first run."""

    replica: DataFrame | None = None
    mapping: DataFrame | None = None
    products: DataFrame | None = None
    prices: DataFrame | None = None


def refresh_market(spark: SparkSession, tables_dir: str, mapping_csv: str, stored: Market = Market(),
                   start: str = RANGE_START, end: str = RANGE_END, run: RunClock = RUN_CLOCK) -> Market:
    """The whole market-price job for a date range, continuing the tables in ``stored``:
    copy the range into the replica, load the mapping file, then derive products and
    numbered prices from the replica and upsert them."""
    def existing(table: DataFrame | None, schema: T.StructType) -> DataFrame:
        return table if table is not None else spark.createDataFrame([], schema)

    in_range = between_dates("date_time", start, end)
    source = scan_table(spark, table_path(tables_dir, "daily_product_prices"), DAILY_PRODUCT_PRICES, in_range)
    replica = _stored(replicate(source, existing(stored.replica, DAILY_PRODUCT_PRICES), ["date_time", "product_id"]),
                      "daily_product_prices_replica", DAILY_PRODUCT_PRICES)
    mapping = load_mapping_csv(spark, mapping_csv, stored.mapping)
    copied = replica.where(in_range)
    products = merge.upsert(existing(stored.products, PRODUCTS), derive_products(copied, mapping, run), ["id"],
                            ["name_th", "group_name", "category_name"])
    earlier = existing(stored.prices, PRODUCTS_PRICE)
    prices = merge.upsert(earlier, derive_product_prices(copied, mapping, earlier, run), ["product_id", "date"], ["id"])
    return Market(replica, mapping, _stored(products, "products", PRODUCTS), _stored(prices, "products_price", PRODUCTS_PRICE))


@dataclass(frozen=True)
class TableCopy:
    """A source table, the stored replica it is upserted into and the key for that; facts
    also name the column of their day."""

    name: str
    source: DataFrame
    replica: DataFrame
    key: tuple[str, ...]
    day: str | None = None


def replicate_tables(copies: list[TableCopy], start: str, end: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Copy dimensions whole and facts from ``start`` to ``end``, both days whole.

    Returns the stored replicas by name and a stored report of ``table_name`` and
    ``submitted`` rows. Of source rows that share a key the greatest in their other columns
    stays; replica rows that the source lacks stay too.
    """
    replicas, counts = {}, []
    for copy in copies:
        rows = copy.source
        if copy.day:
            rows = rows.where((F.col(copy.day) >= F.lit(start).cast("date")) & (F.col(copy.day) < F.date_add(F.lit(end).cast("date"), 1)))
        order = [c for c in rows.columns if c not in copy.key]
        replicas[copy.name] = _stored(merge.upsert(copy.replica, rows, list(copy.key), order), copy.name, copy.replica.schema)
        counts.append(rows.agg(F.lit(copy.name).alias("table_name"), F.count("*").alias("submitted")))
    return replicas, write_report(copies[0].source.sparkSession, reduce(DataFrame.union, counts), "submitted_rows")


def price_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's mean price per day beside its last priced day (``prev_date``,
    ``prev_price``, ``ratio``) and the mean of its priced days in the week up to that day.
    Repeated price rows count once."""
    rows = read_table(spark, tables_dir, "daily_product_prices").where("product_id is not null and avg_price is not null").distinct()
    daily = rows.groupBy("product_id", F.to_date("date_time").alias("price_date")).agg(F.avg("avg_price").alias("price"))
    by_day = Window.partitionBy("product_id").orderBy("price_date")
    week = Window.partitionBy("product_id").orderBy(F.unix_date("price_date")).rangeBetween(-6, Window.currentRow)
    moves = daily.withColumns({"prev_date": F.lag("price_date").over(by_day), "prev_price": F.lag("price").over(by_day),
                               "week_price": F.avg("price").over(week)})
    ratio = F.when(F.col("prev_price") != 0, F.col("price") / F.col("prev_price"))
    return moves.select("product_id", "price_date", "price", "prev_date", "prev_price", ratio.alias("ratio"), "week_price")


PRICE_MOVES_SQL = """
WITH daily AS (
  SELECT product_id, date_time::DATE AS price_date, avg(avg_price) AS price
  FROM (SELECT DISTINCT * FROM daily_product_prices WHERE product_id IS NOT NULL AND avg_price IS NOT NULL)
  GROUP BY ALL)
SELECT product_id, price_date, price, lag(price_date) OVER days AS prev_date, lag(price) OVER days AS prev_price,
       CASE WHEN lag(price) OVER days <> 0 THEN price / lag(price) OVER days END AS ratio,
       avg(price) OVER (PARTITION BY product_id ORDER BY price_date
                        RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS week_price
FROM daily WINDOW days AS (PARTITION BY product_id ORDER BY price_date)
"""
