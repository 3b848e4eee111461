"""Load garden plant soil, height and root depth data from delimited files in different formats."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeprep.operators.skew import salted_join
from lakeprep.sources.folders import Folder
from lakeprep.sources.formats import Delimited
from lakeprep.sources.loads import delimited_load, run_loads, drop_lineage
from lakeprep.tables.changes import delete_where
from lakeprep.tables.warehouse import Warehouse

QUOTED_CSV = Delimited(",", header_records=1, quote='"')

PLANT_SOIL = delimited_load(
    "garden.plant_soil",
    "garden/soil/",
    Delimited("|", header_records=1),
    "plant_name varchar(25), soil_type decimal(1,0)",
)
PLANT_HEIGHTS = delimited_load(
    "garden.plant_heights",
    "garden/heights/",
    QUOTED_CSV,
    "plant_name varchar(20), uom varchar(1), low_end_of_range bigint, high_end_of_range bigint",
)
PLANT_DETAILS = delimited_load(
    "garden.plant_details",
    "garden/details/",
    QUOTED_CSV,
    "plant_name varchar(25), root_depth_code varchar(1)",
)
SOIL_TYPES = delimited_load(
    "garden.soil_types",
    "soil_types.tsv",
    Delimited("\t", header_records=1),
    "soil_type_id bigint, soil_type varchar(15), soil_description varchar(75)",
)

# Popular plants are hot keys on both sides of the join, so their matches fan out.
_RECORDS_PER_SALT_BUCKET = 5_000


def remove_plant(warehouse: Warehouse, plant_name: str, root_depth_code: str) -> int:
    """Delete a plant's detail rows with the given incorrect root depth and return the row count."""
    condition = (col("plant_name") == plant_name) & (
        col("root_depth_code") == root_depth_code
    )
    return delete_where(PLANT_DETAILS.table(warehouse), condition)


def load_plant_profiles(
    landing: Folder, lookups: Folder, warehouse: Warehouse
) -> DataFrame:
    """Load heights, soils and soil types, then left join the height records to the soil data."""
    loads = [(PLANT_HEIGHTS, landing), (PLANT_SOIL, landing), (SOIL_TYPES, lookups)]
    heights, plant_soil, soil_types = (
        drop_lineage(report.table) for report in run_loads(loads, warehouse)
    )
    soil_types = soil_types.toDF("soil_code", "soil_name", "soil_description")
    soil_types = soil_types.withColumn(
        "soil_code", col("soil_code").try_cast("decimal(1,0)")
    )
    soil_details = plant_soil.toDF("plant_name", "soil_code").join(
        soil_types, "soil_code", "left"
    )
    return salted_join(
        heights, soil_details, ["plant_name"], "left", _RECORDS_PER_SALT_BUCKET
    )
