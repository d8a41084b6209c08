"""Reading the stored Parquet tables.

Tables are read lazily by name from a data folder. Nothing is cached or collected:
Catalyst prunes the columns a job uses and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATEMENT_TABLE = "bank_txn"
FEED_TABLE = "statement_feed"
EMPLOYEE_TABLE = "employee"
DEPARTMENT_TABLE = "department"
PAYROLL_TABLE = "payroll"
NAMES_TABLE = "person_names"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, as a lazy Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bank-statement lines (``bank_txn``)."""
    return read_table(spark, data_dir, STATEMENT_TABLE)


def delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement lines as the bank's files delivered them (``statement_feed``)."""
    return read_table(spark, data_dir, FEED_TABLE)


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EMPLOYEE_TABLE)


def departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DEPARTMENT_TABLE)


def payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAYROLL_TABLE)


def person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, NAMES_TABLE)
