"""The folder of a job's stored state follows its input files."""

from diaspark.session import job_dir


def test_state_is_found_again_until_an_input_file_changes(spark, tmp_path):
    table = str(tmp_path / "in" / "t.parquet")
    spark.range(3).write.parquet(table)
    first = job_dir(spark, "job", str(tmp_path / "in"))
    assert job_dir(spark, "job", str(tmp_path / "in")) == first
    spark.range(4).write.mode("append").parquet(table)
    assert job_dir(spark, "job", str(tmp_path / "in")) != first
