"""Export map features as GeoJSON FeatureCollections and read the exported files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    left,
    lit,
    octet_length,
    parse_json,
    regexp_replace,
    sort_array,
    struct,
    to_json,
)

from lakeprep import paths
from lakeprep.functions import geography as geo
from lakeprep.functions.documents import extract_array, integer_at, string_at
from lakeprep.operators.frames import with_computed_column
from lakeprep.operators.ordering import with_running_totals
from lakeprep.plans.maps import features, with_shapes
from lakeprep.scratch import materialize, create_scratch_folder, scratch_scope
from lakeprep.sources.external import relative_path

FILE_BYTES = 4 << 20

_TAGS = ("layer", "name", "amenity", "cuisine", "shop", "addr_street")


@scratch_scope()
def write_geojson(rows: DataFrame, location: str, file_bytes: int = FILE_BYTES) -> None:
    """Write map features to a new location, partitioned by layer, one FeatureCollection per file.

    Features are ordered by id and split into files of about ``file_bytes``, so a large layer is
    written in parallel. Invalid shapes are exported with a null geometry.
    """
    feature_json = concat(
        lit('{"type":"Feature","properties":'),
        to_json(struct("id", *_TAGS), {"ignoreNullFields": "false"}),
        lit(',"geometry":'),
        coalesce(geo.to_geojson("shape"), lit("null")),
        lit("}"),
    )
    serialized_df = materialize(
        with_shapes(rows).select("layer", "id", feature_json.alias("feature"))
    )
    offsets_df = with_running_totals(
        serialized_df, ["layer", "id"], {"end": octet_length("feature")}
    )
    joined_features = array_join(
        sort_array(collect_list(struct("id", "feature")))["feature"], ","
    )
    document = concat(
        lit('{"type":"FeatureCollection","features":['), joined_features, lit("]}")
    )
    files_df = offsets_df.groupBy("layer", floor(col("end") / file_bytes)).agg(
        document.alias("text")
    )
    partition_col = regexp_replace(left("layer", lit(100)), r"\W", "_").alias("layer")
    writer = files_df.select(partition_col, "text").write.option("maxRecordsPerFile", 1)
    writer.partitionBy("layer").text(location)


def read_geojson(spark: SparkSession, location: str) -> DataFrame:
    """Read the features written by ``write_geojson``, with their ``shape`` and ``file_name``."""
    files_df = spark.read.text(
        paths.escape_glob(location), wholetext=True, recursiveFileLookup=True
    )
    features_df = files_df.select(
        explode(extract_array(parse_json("value"), "$.features")).alias("feature"),
        relative_path(paths.as_uri(spark, location)).alias("file_name"),
    )
    return with_computed_column(
        features_df, "shape", geo.from_feature(col("feature"))
    ).select(
        integer_at("feature", "$.properties.id").alias("id"),
        *(string_at("feature", f"$.properties.{tag}").alias(tag) for tag in _TAGS),
        "shape",
        "file_name",
    )


def export_map_geojson(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export all map features and read them back, with each shape as GeoJSON and WKT."""
    location = location or f"{create_scratch_folder(spark, 'export')}/map"
    write_geojson(features(spark, data_dir), location)
    geometry_cols = geo.to_geojson("shape").alias("geometry"), geo.to_wkt(
        "shape"
    ).alias("wkt")
    return read_geojson(spark, location).select(
        "id", *_TAGS, *geometry_cols, "file_name"
    )
