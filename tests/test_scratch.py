from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import rand

from lakeprep import paths
from lakeprep.operators.frames import repartition_for_parallelism
from lakeprep.scratch import materialize, release, scratch_scope, get_checkpoint_folder


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_materialize_writes_to_checkpoint_folder(spark):
    checkpoint_path = urlparse(
        paths.qualify_path(spark, get_checkpoint_folder(spark))
    ).path
    assert get_first_input_file(materialize(spark.range(3))).is_relative_to(
        checkpoint_path
    )


def test_checkpoint_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scope_cleans_up_only_its_own_files_and_only_on_success(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_df = materialize(outer_df)
    with pytest.raises(KeyError), scratch_scope():
        failed_scope_df = materialize(outer_df)
        raise KeyError
    assert [
        get_first_input_file(df).exists()
        for df in (outer_df, inner_df, failed_scope_df)
    ] == [True, False, True]


def test_materialized_data_can_outlive_scope_or_be_released_early(spark):
    with scratch_scope():
        with scratch_scope() as retain:
            temp_df = materialize(spark.range(3))
            retained_df = retain(temp_df)
            release(temp_df)
            assert not get_first_input_file(temp_df).exists()
        assert retained_df.count() == 3
    assert not get_first_input_file(retained_df).exists()


def test_repartitions_only_inputs_with_too_few_row_groups(spark):
    cores = spark.sparkContext.defaultParallelism

    def is_repartitioned(num_rows, num_files):
        df = materialize(
            spark.range(num_rows, numPartitions=num_files).withColumn("r", rand(1))
        )
        return repartition_for_parallelism(df, "id") is not df

    assert is_repartitioned(400_000, 1) == (cores > 2)
    assert not is_repartitioned(400_000, cores) and not is_repartitioned(10, 1)
