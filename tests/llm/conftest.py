import pytest


@pytest.fixture
def folder(spark, tmp_path):
    """Stores rows as tables and returns their folder: ``folder(documents=(rows, schema))``."""
    def write(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write
