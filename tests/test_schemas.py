"""Stored tables are checked file by file."""

import pytest

from encore.sources.tables import SchemaMismatch, read_table


@pytest.mark.parametrize("second", ["id, name", "id, name, 1 AS email"])
def test_every_file_of_a_folder_is_checked(spark, tmp_path, second):
    path = str(tmp_path / "publishers.parquet")
    rows = spark.sql("SELECT 1L AS id, 'a' AS name, 'a@b.c' AS email")
    rows.write.parquet(path)
    rows.write.mode("append").parquet(path)
    assert read_table(spark, str(tmp_path), "publishers").count() == 2
    rows.selectExpr(*second.split(", ")).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="email"):
        read_table(spark, str(tmp_path), "publishers")
