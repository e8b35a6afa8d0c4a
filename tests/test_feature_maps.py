"""Feature maps of whole genotype tables."""

from pyspark.sql import functions as F

from traitcast.functions.genotype import feature_map
from traitcast.operators.feature_maps import feature_maps


def test_maps_equal_the_expression_and_are_spread_over_tasks(spark):
    rows = [("a", f"S{i}", [1 + (i + j) % 3 for j in range(1 + i % 7)]) for i in range(60)]
    # all samples in one partition, as after a shuffle of small packed codes
    genotypes = spark.createDataFrame(rows, "file_name string, sample_id string, codes array<tinyint>").coalesce(1)
    got = feature_maps(genotypes, 2, 2)
    assert {r.sample_id: r.features for r in got.collect()} == {
        r.sample_id: r.features for r in genotypes.select("sample_id", feature_map(F.col("codes"), 2, 2).alias("features")).collect()}
    assert got.select(F.spark_partition_id()).distinct().count() > 1
