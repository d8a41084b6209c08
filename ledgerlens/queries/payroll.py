"""Payroll queries: whole-table aggregates, per-department statistics and rankings.

Every query reads the whole ``payroll`` table of ``data_dir``. Departments are compared
as written (case and blanks count) and a NULL department is a department of its own.

The ``*_SQL`` constants state in DuckDB SQL what the query beside them returns; the
tests run both and compare. Queries whose result is not fixed (estimates, numbering of
tied rows) have no SQL and are tested by their properties instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.aggregates import (
    exact_long_sum,
    first_in_order,
    last_in_order,
    sorted_values,
)
from ledgerlens.operators.ranking import (
    top_ranked,
    with_cume_dist,
    with_dense_rank,
    with_ntile,
    with_partition_mean,
    with_rank,
    with_row_number,
)
from ledgerlens.sources.tables import payroll

# Target relative standard deviation of the distinct-count estimates.
APPROX_RSD = 0.05


def salary_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated numbers of distinct salaries and distinct employee names (HyperLogLog++)."""
    return payroll(spark, data_dir).agg(
        F.approx_count_distinct("salary", APPROX_RSD).alias("approx_salaries"),
        F.approx_count_distinct("employee_name", APPROX_RSD).alias("approx_names"))


MEAN_SALARY_SQL = "SELECT avg(salary) AS avg_salary FROM payroll"


def mean_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return payroll(spark, data_dir).agg(F.avg("salary").alias("avg_salary"))


MEAN_SALARY_BY_MEAN_SQL = "SELECT avg(salary) AS mean_salary FROM payroll"


def mean_salary_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same mean, computed with ``mean``, Spark's other name for ``avg``."""
    return payroll(spark, data_dir).agg(F.mean("salary").alias("mean_salary"))


DEPARTMENT_SALARY_LISTS_SQL = """
SELECT department,
       list_sort(list(salary) FILTER (WHERE salary IS NOT NULL)) AS salaries
FROM payroll GROUP BY department"""


def department_salary_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-NULL salary of each department, repeats kept, ascending."""
    return sorted_values(payroll(spark, data_dir), ["department"], "salary", "salaries")


DEPARTMENT_SALARY_SETS_SQL = """
SELECT department,
       list_sort(list(DISTINCT salary) FILTER (WHERE salary IS NOT NULL)) AS salaries
FROM payroll GROUP BY department"""


def department_salary_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct non-NULL salaries of each department, ascending."""
    return sorted_values(payroll(spark, data_dir), ["department"], "salary", "salaries",
                         distinct=True)


DISTINCT_PAIRS_SQL = """
SELECT count(*) AS distinct_pairs FROM (
  SELECT DISTINCT department, salary FROM payroll
  WHERE department IS NOT NULL AND salary IS NOT NULL)"""


def distinct_department_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct (department, salary) pairs with neither NULL."""
    return payroll(spark, data_dir).agg(
        F.count_distinct("department", "salary").alias("distinct_pairs"))


SALARY_COUNT_SQL = "SELECT count(salary) AS salary_count FROM payroll"


def salary_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return payroll(spark, data_dir).agg(F.count("salary").alias("salary_count"))


# Order in which payroll rows are first and last: by name, then salary with NULL first.
def _payroll_order():
    return [F.col("employee_name"), F.col("salary")]


FIRST_SALARY_SQL = """
SELECT first(salary ORDER BY employee_name, salary NULLS FIRST) AS first_salary FROM payroll"""


def first_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary on the first row by (employee_name, salary NULLS FIRST), even if NULL."""
    return payroll(spark, data_dir).agg(
        first_in_order("salary", _payroll_order()).alias("first_salary"))


LAST_SALARY_SQL = """
SELECT last(salary ORDER BY employee_name, salary NULLS FIRST) AS last_salary FROM payroll"""


def last_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary on the last row by (employee_name, salary NULLS FIRST), even if NULL."""
    return payroll(spark, data_dir).agg(
        last_in_order("salary", _payroll_order()).alias("last_salary"))


SALARY_KURTOSIS_SQL = "SELECT kurtosis_pop(salary) AS kurtosis FROM payroll"


def salary_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population excess kurtosis m4 / m2^2 - 3; NULL when all values are equal."""
    return payroll(spark, data_dir).agg(F.kurtosis("salary").alias("kurtosis"))


MAX_SALARY_SQL = "SELECT max(salary) AS max_salary FROM payroll"


def max_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return payroll(spark, data_dir).agg(F.max("salary").alias("max_salary"))


MIN_SALARY_SQL = "SELECT min(salary) AS min_salary FROM payroll"


def min_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return payroll(spark, data_dir).agg(F.min("salary").alias("min_salary"))


SALARY_SUM_SQL = "SELECT CAST(sum(salary) AS BIGINT) AS sum_salary FROM payroll"


def salary_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 64-bit total of the salaries; overflow fails instead of wrapping."""
    return payroll(spark, data_dir).agg(exact_long_sum("salary").alias("sum_salary"))


DISTINCT_SALARY_SUM_SQL = """
SELECT CAST(sum(DISTINCT salary) AS BIGINT) AS sum_distinct_salary FROM payroll"""


def distinct_salary_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of the distinct salary values, each once."""
    return payroll(spark, data_dir).agg(F.sum_distinct("salary").alias("sum_distinct_salary"))


DEPARTMENT_SALARY_SUMMARY_SQL = """
SELECT department, count(*) AS rows, count(salary) AS salary_count,
       CAST(sum(salary) AS BIGINT) AS sum_salary, avg(salary) AS avg_salary,
       min(salary) AS min_salary, max(salary) AS max_salary,
       count(DISTINCT salary) AS distinct_salaries, kurtosis_pop(salary) AS kurtosis
FROM payroll GROUP BY department"""


def department_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-department salary statistics in one aggregation.

    The distinct count shares the aggregation: Spark first combines rows per
    (department, salary) map-side, so a large department is spread over many tasks.
    """
    return payroll(spark, data_dir).groupBy("department").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("salary").alias("salary_count"),
        exact_long_sum("salary").alias("sum_salary"),
        F.avg("salary").alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.count_distinct("salary").alias("distinct_salaries"),
        F.kurtosis("salary").alias("kurtosis"))


def _department_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return payroll(spark, data_dir).select("employee_name", "department", "salary")


def salary_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows numbered 1..n within each department by ascending salary (NULL first)."""
    return with_row_number(_department_rows(spark, data_dir), ["department"], "salary")


SALARY_RANKS_SQL = """
SELECT employee_name, department, salary,
       CAST(rank() OVER (PARTITION BY department ORDER BY salary ASC NULLS FIRST) AS INTEGER)
         AS rank
FROM payroll"""


def salary_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank within department by ascending salary, with gaps after ties."""
    return with_rank(_department_rows(spark, data_dir), ["department"], "salary")


SALARY_DENSE_RANKS_SQL = """
SELECT employee_name, department, salary,
       CAST(dense_rank() OVER (PARTITION BY department ORDER BY salary ASC NULLS FIRST)
         AS INTEGER) AS dense_rank
FROM payroll"""


def salary_dense_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank within department by ascending salary, without gaps."""
    return with_dense_rank(_department_rows(spark, data_dir), ["department"], "salary")


def salary_halves(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Each department's rows split into n salary buckets (halves by default)."""
    return with_ntile(_department_rows(spark, data_dir), ["department"], "salary", n)


SALARY_CUME_DIST_SQL = """
SELECT employee_name, department, salary,
       cume_dist() OVER (PARTITION BY department ORDER BY salary ASC NULLS FIRST) AS cume_dist
FROM payroll"""


def salary_cume_dist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the department's rows at or below each row's salary."""
    return with_cume_dist(_department_rows(spark, data_dir), ["department"], "salary")


DEPARTMENT_MEAN_SQL = """
SELECT employee_name, department, salary,
       avg(salary) OVER (PARTITION BY department) AS avg_salary
FROM payroll"""


def department_mean_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The department's mean salary, over the whole department, on every row."""
    return with_partition_mean(_department_rows(spark, data_dir), ["department"], "salary",
                               "avg_salary")


TOP_PAID_SQL = """
SELECT * FROM (
  SELECT employee_name, department, salary,
         CAST(rank() OVER (PARTITION BY department ORDER BY salary DESC) AS INTEGER) AS rank
  FROM payroll WHERE salary IS NOT NULL)
WHERE rank <= 3"""


def top_paid(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k highest salaries of each department, every row tied at the cut kept."""
    return top_ranked(_department_rows(spark, data_dir), ["department"], "salary", k)
