"""Size and layout guards: checked broadcasts and spreading of few-file scans."""

from dialsense.operators.tagging import fits, maybe_broadcast
from dialsense.sources.tables import spread


def test_fits_counts_at_most_one_row_past_the_limit(spark):
    df = spark.range(100)
    assert fits(df, 100) and not fits(df, 99)
    assert "broadcast" in maybe_broadcast(df, 100)._jdf.queryExecution().analyzed().toString().lower()
    assert maybe_broadcast(df, 10) is df


def test_spread_only_when_files_are_fewer_than_cores(spark, tmp_path):
    few, many = str(tmp_path / "few"), str(tmp_path / "many")
    spark.range(1000).coalesce(1).write.parquet(few)
    spark.range(1000).repartition(6).write.parquet(many)
    one_file = spark.read.parquet(few)
    spread_plan = spread(one_file, 4)._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition" in spread_plan
    six_files = spark.read.parquet(many)
    assert spread(six_files, 4) is six_files
    assert sorted(r[0] for r in spread(one_file, 4).collect()) == list(range(1000))
