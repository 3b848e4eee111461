"""Inspect landing area files, load them and audit the resulting tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, get, lit, regexp_extract, substring_index

from lakeprep.operators.frames import register_view
from lakeprep.plans.countries import (
    COUNTRIES,
    COUNTRY_CURRENCIES,
    CURRENCIES,
    EXPECTED_COUNTRIES,
)
from lakeprep.plans.garden import PLANT_DETAILS, PLANT_HEIGHTS, PLANT_SOIL, SOIL_TYPES
from lakeprep.plans.library import AUTHOR_FILES, BOOK_FILES
from lakeprep.plans.log_files import ARCHIVED_LOGS, RAW_LOGS
from lakeprep.plans.shop import PRODUCT_FILES, accessory_lines, accessory_matches
from lakeprep.plans.smoothies import FRUIT_OPTIONS
from lakeprep.plans.trail_maps import TRAIL_FILES, trail_documents
from lakeprep.plans.tweets import TWEET_FILES
from lakeprep.sources.folders import FileView, Folder, every_record
from lakeprep.sources.formats import Delimited
from lakeprep.sources.loads import read_load_history, rejected_files, run_loads
from lakeprep.tables.warehouse import Warehouse, audit_namespaces, audit_tables

# One load per landing area folder (except images) and one per lookup file.
LANDING_LOADS = (
    *(RAW_LOGS, ARCHIVED_LOGS, TWEET_FILES, AUTHOR_FILES, BOOK_FILES, TRAIL_FILES),
    *(PLANT_SOIL, PLANT_HEIGHTS, PLANT_DETAILS, FRUIT_OPTIONS, *PRODUCT_FILES),
)
LOOKUP_LOADS = (COUNTRIES, CURRENCIES, COUNTRY_CURRENCIES, SOIL_TYPES)

PREVIEW_FORMATS = {
    "default": Delimited(),
    "pipe": Delimited("|", header_records=1),
    "tab": Delimited("\t", header_records=1),
}

# Tables with known row counts. The flowers table has no load yet, which the audit should report.
EXPECTED_ROW_COUNTS = {COUNTRIES.table_name: EXPECTED_COUNTRIES, "flowers.flowers": 0}


def inventory(folder: Folder, prefix: str = "") -> DataFrame:
    """List every file under a prefix with its folder, name and stored size."""
    return folder.files(prefix).select(
        "relative_path",
        regexp_extract("relative_path", "(?s)^(.*)/", 1).alias("folder"),
        substring_index("relative_path", "/", -1).alias("file_name"),
        "size_bytes",
    )


def preview_fields(
    folder: Folder,
    prefix: str,
    formats: Mapping[str, Delimited] = PREVIEW_FORMATS,
    num_fields: int = 3,
) -> DataFrame:
    """Preview the first fields of every record in each format, to find one that parses correctly."""
    files = folder.files(prefix)

    def preview(name: str, file_format: Delimited) -> DataFrame:
        return every_record(folder.records(file_format, files)).select(
            lit(name).alias("format_name"),
            "relative_path",
            "record_number",
            *(
                get("value", index).alias(f"c{index + 1}")
                for index in range(num_fields)
            ),
            array_size("value").alias("field_count"),
        )

    return reduce(DataFrame.union, (preview(*item) for item in formats.items()))


def create_file_views(landing: Folder) -> list[FileView]:
    """Create views over the product and trail files that reflect the files present at read time."""
    return [
        FileView("sweatband_product_line", landing, accessory_lines),
        FileView("sweatband_coordination", landing, accessory_matches),
        FileView("geojson_trails", landing, trail_documents),
    ]


def load_landing_area(landing: Folder, warehouse: Warehouse) -> DataFrame:
    """Load new files from every folder and return all files rejected so far, with the reason."""
    reports = run_loads([(load, landing) for load in LANDING_LOADS], warehouse)
    rejected_per_table = (
        rejected_files(report.table).withColumn("table_name", lit(load.table_name))
        for load, report in zip(LANDING_LOADS, reports)
    )
    all_rejected = reduce(DataFrame.union, rejected_per_table)
    return all_rejected.select("table_name", "relative_path", "reason_class", "reason")


def load_and_audit(
    landing: Folder,
    lookups: Folder,
    warehouse: Warehouse,
    known_row_counts: Mapping[str, int] = EXPECTED_ROW_COUNTS,
) -> DataFrame:
    """Run the delimited loads, then compare each table's actual and expected row counts.

    The expected count defaults to the number of source records, including rejected ones.
    Expected and actual namespaces are registered as the ``namespace_audit`` view.
    """
    loads = [(load, lookups) for load in (COUNTRIES, CURRENCIES, SOIL_TYPES)]
    loads += [(load, landing) for load in (PLANT_SOIL, PLANT_HEIGHTS, FRUIT_OPTIONS)]
    expected_counts = {}
    for (load, _), report in zip(loads, run_loads(loads, warehouse)):
        expected_counts[load.table_name] = (
            read_load_history(report.table).agg(F.sum("records")).first()[0] or 0
        )
    expected_counts |= known_row_counts

    namespaces = {name.partition(".")[0] for name in expected_counts}
    register_view(audit_namespaces(warehouse, namespaces), "namespace_audit")
    audit = audit_tables(warehouse, expected_counts)
    return audit.withColumn("table_name", substring_index("table_name", ".", -1))
