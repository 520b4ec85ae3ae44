"""Settings that keep jobs on large inputs from spilling."""

from ratewise.plans.store import TableStore, stored_bytes
from ratewise.session import SHUFFLE_BYTES, prepare, spread_shuffles

PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_shuffles_start_with_partitions_in_proportion_to_the_input(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread_shuffles(spark, 1000 * SHUFFLE_BYTES)
    assert spark.conf.get(PARTITIONS) == "1000"
    spread_shuffles(spark, 1)
    assert spark.conf.get(PARTITIONS) == str(least)


def test_a_table_in_two_parts_is_written_without_sorting(spark, scratch_dir):
    prepare(spark)
    rows = spark.range(100).selectExpr("id", "id % 2 = 0 as even")
    written = TableStore(spark, scratch_dir).write(rows, "parts", ["even"])
    assert sorted((r.id, str(r.even).lower()) for r in written.collect()) == [(i, "true" if i % 2 == 0 else "false") for i in range(100)]
    assert stored_bytes(spark, [scratch_dir]) > 0
    spark.sql(f"CREATE TABLE parts_plan (id LONG, even BOOLEAN) USING parquet PARTITIONED BY (even) LOCATION '{scratch_dir}/plan'")
    rows.createOrReplaceTempView("parts_rows")
    plan = spark.sql("EXPLAIN INSERT INTO parts_plan SELECT id, even FROM parts_rows").first()[0]
    spark.sql("DROP TABLE parts_plan")
    assert "Sort" not in plan
