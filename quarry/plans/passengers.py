"""Passenger lists delivered as compressed text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import state_dir
from quarry.sources.files import read_csv
from quarry.store.tables import write_new_version

PASSENGER_SCHEMA = ("passenger_id long, pclass int, survived string, name string, sex string, age double, fare double, "
                    "embarked string, home_dest string")


def load_passengers(spark: SparkSession, folder: str, table: str = "passengers") -> DataFrame:
    """Replace ``table`` by the rows of the delivered files, where ``?`` stands for a missing value."""
    rows = read_csv(spark, folder, PASSENGER_SCHEMA, null_value="?", multi_line=True)
    return write_new_version(rows, table, state_dir(spark, "tables", table))[0]
