"""Staff queries: employees joined to departments, superiors and reporting chains.

Every query reads the whole ``employee`` and ``department`` tables of ``data_dir``. An
employee's ``emp_dept_id`` text matches a department when, ignoring surrounding blanks,
it is an optionally signed base-10 integer equal to ``dept_id``; NULL and malformed text
never match and never fail a query. The placeholders ``-1`` and ``""`` are ordinary
values.

The ``*_SQL`` constants state in DuckDB SQL what the query beside them returns; the
tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.hierarchy import chain_to_top
from ledgerlens.operators.joins import (
    direct_superiors,
    integer_key,
    join_on_integer_text,
)
from ledgerlens.operators.near_names import near_names
from ledgerlens.operators.ranking import with_rank
from ledgerlens.operators.teams import totals_below
from ledgerlens.sources.tables import departments, employees, payroll

# The department id an employee's text denotes, in DuckDB.
_DEPT_KEY = """CASE WHEN regexp_full_match(trim(e.emp_dept_id, ' '), '[+-]?[0-9]+')
     THEN TRY_CAST(trim(e.emp_dept_id, ' ') AS BIGINT) END"""

_PAIRS = f"""
SELECT e.*, d.dept_name, d.dept_id
FROM employee e {{how}} JOIN department d ON {_DEPT_KEY} = d.dept_id"""


def _join(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    return join_on_integer_text(employees(spark, data_dir), departments(spark, data_dir),
                                "emp_dept_id", "dept_id", how)


EMPLOYEE_DEPARTMENT_PAIRS_SQL = _PAIRS.format(how="INNER")


def employee_department_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee with the department their text denotes (inner join)."""
    return _join(spark, data_dir, "inner")


ALL_EMPLOYEES_AND_DEPARTMENTS_SQL = _PAIRS.format(how="FULL OUTER")


def all_employees_and_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching pairs, unmatched employees and unmatched departments (full outer join)."""
    return _join(spark, data_dir, "full")


EMPLOYEES_WITH_DEPARTMENT_SQL = _PAIRS.format(how="LEFT OUTER")


def employees_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee, with department columns where one matches (left outer join)."""
    return _join(spark, data_dir, "left")


DEPARTMENTS_WITH_STAFF_SQL = _PAIRS.format(how="RIGHT OUTER")


def departments_with_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every department with its matching employees, kept when it has none (right outer)."""
    return _join(spark, data_dir, "right")


EMPLOYEES_IN_KNOWN_DEPARTMENT_SQL = f"""
SELECT e.* FROM employee e
WHERE EXISTS (SELECT 1 FROM department d WHERE d.dept_id = {_DEPT_KEY})"""


def employees_in_known_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose department exists, employee columns only (left semi join)."""
    return _join(spark, data_dir, "left_semi")


EMPLOYEES_WITHOUT_DEPARTMENT_SQL = f"""
SELECT e.* FROM employee e
WHERE NOT EXISTS (SELECT 1 FROM department d WHERE d.dept_id = {_DEPT_KEY})"""


def employees_without_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose department text matches no department, NULL and malformed text
    included (left anti join)."""
    return _join(spark, data_dir, "left_anti")


DIRECT_SUPERIORS_SQL = """
SELECT e.emp_id, e.name, e.superior_emp_id, s.name AS superior_emp_name
FROM employee e JOIN employee s ON e.superior_emp_id = s.emp_id
WHERE e.superior_emp_id <> -1"""


def superiors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee with their direct superior's id and name (self join, one level)."""
    return direct_superiors(employees(spark, data_dir))


RESOLVED_DEPARTMENT_IDS_SQL = f"""
SELECT e.emp_id, e.emp_dept_id, d.dept_id, d.dept_name
FROM employee e LEFT JOIN department d ON {_DEPT_KEY} = d.dept_id"""


def resolved_department_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's department text beside the department id and name it resolves to."""
    return _join(spark, data_dir, "left").select("emp_id", "emp_dept_id", "dept_id",
                                                 "dept_name")


def _sql_join(spark: SparkSession, data_dir: str, text: str) -> DataFrame:
    return spark.sql(text, e=employees(spark, data_dir), d=departments(spark, data_dir))


# The department id an employee's text denotes, in Spark SQL.
_SPARK_DEPT_KEY = r"""CASE WHEN trim(e.emp_dept_id) RLIKE r'^[+-]?[0-9]+\z'
         THEN try_cast(trim(e.emp_dept_id) AS BIGINT) END"""


def pairs_by_comma_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inner join written in SQL as a comma list with the equality in WHERE;
    Catalyst turns it into an equi-join, never a cross product."""
    return _sql_join(spark, data_dir, f"""
        SELECT e.*, d.dept_name, d.dept_id FROM {{e}} e, {{d}} d
        WHERE {_SPARK_DEPT_KEY} = d.dept_id""")


def pairs_by_join_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inner join written in SQL with INNER JOIN ... ON."""
    return _sql_join(spark, data_dir, f"""
        SELECT e.*, d.dept_name, d.dept_id FROM {{e}} e INNER JOIN {{d}} d
        ON {_SPARK_DEPT_KEY} = d.dept_id""")


DEPARTMENT_HEADCOUNT_SQL = f"""
SELECT d.dept_id, d.dept_name, count(e.emp_id) AS headcount, avg(e.salary) AS avg_salary
FROM department d LEFT JOIN employee e ON {_DEPT_KEY} = d.dept_id
GROUP BY d.dept_id, d.dept_name"""


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff count and mean salary for every department on file, 0 and NULL when empty.

    Employees are aggregated per department id first (map-side combined), so only one
    row per department meets the department table.
    """
    staff = (employees(spark, data_dir)
             .select(integer_key("emp_dept_id").alias("_dept"), "salary")
             .where(F.col("_dept").isNotNull())
             .groupBy("_dept")
             .agg(F.count(F.lit(1)).alias("headcount"), F.avg("salary").alias("avg_salary")))
    depts = departments(spark, data_dir)
    joined = depts.join(staff, depts["dept_id"] == staff["_dept"], "left")
    return joined.select("dept_id", "dept_name",
                         F.coalesce(F.col("headcount"), F.lit(0)).alias("headcount"),
                         "avg_salary")


EMPLOYEE_SALARY_RANKS_SQL = f"""
SELECT e.emp_id, e.name, d.dept_name, e.salary,
       CAST(rank() OVER (PARTITION BY d.dept_id ORDER BY e.salary DESC NULLS LAST)
         AS INTEGER) AS salary_rank
FROM employee e JOIN department d ON {_DEPT_KEY} = d.dept_id"""


def employee_salary_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched employees with their department name and salary rank (highest first,
    NULL salaries last and tied)."""
    pairs = _join(spark, data_dir, "inner").select("emp_id", "name", "dept_id", "dept_name",
                                                   "salary")
    ranked = with_rank(pairs, ["dept_id"], "salary", "salary_rank", descending=True)
    return ranked.select("emp_id", "name", "dept_name", "salary", "salary_rank")


MANAGEMENT_CHAIN_SQL = """
WITH RECURSIVE walk(emp_id, cur, depth, path) AS (
  SELECT emp_id, emp_id, 0, [emp_id] FROM employee
  UNION ALL
  SELECT w.emp_id, e.superior_emp_id, w.depth + 1, list_append(w.path, e.superior_emp_id)
  FROM walk w JOIN employee e ON e.emp_id = w.cur
  WHERE e.superior_emp_id <> -1 AND NOT list_contains(w.path, e.superior_emp_id)
),
last AS (
  SELECT emp_id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY emp_id
)
SELECT l.emp_id,
       CAST(CASE WHEN e.superior_emp_id = -1 THEN l.depth END AS INTEGER) AS depth,
       CASE WHEN e.superior_emp_id = -1 THEN l.cur END AS top_emp_id
FROM last l LEFT JOIN employee e ON e.emp_id = l.cur"""


def management_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's depth below the top of their reporting chain and that top's id."""
    return chain_to_top(employees(spark, data_dir), "emp_id", "superior_emp_id", -1,
                        "depth", "top_emp_id")


TEAM_PAYROLL_SQL = """
WITH RECURSIVE above(emp_id, boss) AS (
  SELECT e.emp_id, b.emp_id FROM employee e JOIN employee b ON b.emp_id = e.superior_emp_id
  WHERE e.superior_emp_id <> -1
  UNION
  SELECT a.emp_id, b.emp_id FROM above a JOIN employee e ON e.emp_id = a.boss
  JOIN employee b ON b.emp_id = e.superior_emp_id WHERE e.superior_emp_id <> -1
),
team AS (
  SELECT a.boss, count(*) AS n, CAST(sum(e.salary) AS BIGINT) AS pay
  FROM above a JOIN employee e ON e.emp_id = a.emp_id WHERE a.boss <> a.emp_id GROUP BY a.boss),
direct AS (
  SELECT superior_emp_id AS boss, count(*) AS n FROM employee WHERE superior_emp_id <> emp_id GROUP BY ALL)
SELECT e.emp_id, coalesce(d.n, 0) AS direct_reports, coalesce(t.n, 0) AS team_size, t.pay AS team_salary
FROM employee e LEFT JOIN direct d ON d.boss = e.emp_id LEFT JOIN team t ON t.boss = e.emp_id"""


def team_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee: direct reports, and the size and total salary of everyone below them."""
    staff = employees(spark, data_dir).withColumn(
        "superior_emp_id", F.nullif(F.col("superior_emp_id"), F.lit(-1)))
    return totals_below(staff, "emp_id", "superior_emp_id", "salary").toDF(
        "emp_id", "direct_reports", "team_size", "team_salary")


NEAR_NAMES_SQL = """
WITH p AS (SELECT employee_name, count(*) AS payroll_rows FROM payroll GROUP BY employee_name)
SELECT emp_id, name, employee_name, CAST(levenshtein(lower(name), lower(employee_name)) AS INTEGER) AS distance, payroll_rows
FROM employee JOIN p ON abs(length(name) - length(employee_name)) <= 4 AND levenshtein(lower(name), lower(employee_name)) <= 2"""


def near_payroll_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll names that equal or nearly equal a name in the staff register."""
    return near_names(employees(spark, data_dir).select("emp_id", "name"), payroll(spark, data_dir).select("employee_name"))
