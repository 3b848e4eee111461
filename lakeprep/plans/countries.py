"""Countries, currencies, sales regions and market segments."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, upper

from lakeprep.operators.frames import register_view
from lakeprep.sources.datasets import read_dataset
from lakeprep.sources.folders import Folder
from lakeprep.sources.formats import Delimited
from lakeprep.sources.loads import delimited_load, drop_lineage
from lakeprep.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

# The number of countries in ISO 3166-1.
EXPECTED_COUNTRIES = 249

PLAIN_CSV = Delimited(",", "\n", header_records=1)

COUNTRIES = delimited_load(
    "international.countries",
    "countries.csv",
    Delimited("|", "\r", header_records=1, quote='"'),
    """iso_country_name varchar(100), country_name_official varchar(200), sovereignty varchar(40),
    alpha_code_2digit varchar(2), alpha_code_3digit varchar(3), numeric_country_code bigint,
    iso_subdivision varchar(15), internet_domain_code varchar(10)""",
)
CURRENCIES = delimited_load(
    "international.currencies",
    "currencies.csv",
    PLAIN_CSV,
    """currency_id bigint, currency_char_code varchar(3), currency_symbol varchar(4),
    currency_digital_code varchar(3), currency_digital_name varchar(30)""",
)
COUNTRY_CURRENCIES = delimited_load(
    "international.country_currencies",
    "country_currency.csv",
    PLAIN_CSV,
    """country_code varchar(3), country_number bigint, country_name varchar(100),
    currency_name varchar(100), currency_code varchar(3), currency_number bigint""",
)


def load_country_list(lookup_folder: Folder, warehouse: Warehouse) -> DataFrame:
    """Load the country file, logging a warning if the row count is not as expected."""
    table = COUNTRIES.run(lookup_folder, warehouse).table
    row_count = table.state().row_count
    level = logging.INFO if row_count == EXPECTED_COUNTRIES else logging.WARNING
    log.log(level, "found %d countries, expected %d", row_count, EXPECTED_COUNTRIES)
    return drop_lineage(table)


def load_currency_codes(lookup_folder: Folder, warehouse: Warehouse) -> DataFrame:
    """Load the country-currency mapping and register its codes as the ``simple_currency`` view."""
    country_currencies = COUNTRY_CURRENCIES.run(lookup_folder, warehouse).table.read()
    codes = country_currencies.select("country_code", "currency_code").toDF(
        "cty_code", "cur_code"
    )
    return register_view(codes, "simple_currency")


def with_regions(
    countries: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Left join countries to regions by nation name and register the ``country_dimension`` view."""
    dimension = (
        countries.join(nations, upper("iso_country_name") == col("n_name"), "left")
        .join(regions, col("n_regionkey") == col("r_regionkey"), "left")
        .withColumnRenamed("r_name", "region")
        .select(
            "iso_country_name", "country_name_official", "alpha_code_2digit", "region"
        )
    )
    return register_view(dimension, "country_dimension")


def _nations_in_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    nations, regions = (
        read_dataset(spark, data_dir, name) for name in ("nation", "region")
    )
    nation_regions = nations.join(regions, col("n_regionkey") == col("r_regionkey"))
    return nation_regions.select(
        col("r_name").alias("region"), col("n_name").alias("nation")
    )


def nations_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nations with a matching region, sorted by region and name."""
    return _nations_in_regions(spark, data_dir).orderBy("region", "nation")


def nation_counts_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null nation names per region, omitting regions with no nations."""
    by_region = _nations_in_regions(spark, data_dir).groupBy("region")
    return by_region.agg(count("nation").alias("num_countries"))


def customers_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per market segment, sorted by ascending count."""
    by_segment = read_dataset(spark, data_dir, "customer").groupBy("c_mktsegment")
    return by_segment.agg(count("*").alias("customers")).orderBy("customers")


# Equivalent DuckDB queries, used to cross-check the results.

NATIONS_BY_REGION_SQL = """
    SELECT r.r_name AS region, n.n_name AS nation
    FROM region r JOIN nation n ON r.r_regionkey = n.n_regionkey ORDER BY ALL"""

NATION_COUNTS_SQL = f"""
    SELECT region, count(nation) AS num_countries FROM ({NATIONS_BY_REGION_SQL}) GROUP BY ALL"""

CUSTOMERS_PER_SEGMENT_SQL = """
    SELECT c_mktsegment, count(*) AS customers FROM customer GROUP BY ALL ORDER BY customers"""
