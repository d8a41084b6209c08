"""Payroll, staff and name queries against DuckDB, plus checks of results SQL cannot fix."""

from __future__ import annotations

import os

import duckdb
import pytest

from conftest import assert_same_rows
from ledgerlens.queries import names as N
from ledgerlens.queries import payroll as P
from ledgerlens.queries import staff as S

PAYROLL = [
    (P.mean_salary, P.MEAN_SALARY_SQL), (P.mean_salary_by_mean, P.MEAN_SALARY_BY_MEAN_SQL),
    (P.department_salary_lists, P.DEPARTMENT_SALARY_LISTS_SQL),
    (P.department_salary_sets, P.DEPARTMENT_SALARY_SETS_SQL),
    (P.distinct_department_salaries, P.DISTINCT_PAIRS_SQL), (P.salary_count, P.SALARY_COUNT_SQL),
    (P.first_salary, P.FIRST_SALARY_SQL), (P.last_salary, P.LAST_SALARY_SQL),
    (P.salary_kurtosis, P.SALARY_KURTOSIS_SQL), (P.max_salary, P.MAX_SALARY_SQL),
    (P.min_salary, P.MIN_SALARY_SQL), (P.salary_sum, P.SALARY_SUM_SQL),
    (P.distinct_salary_sum, P.DISTINCT_SALARY_SUM_SQL),
    (P.department_salary_summary, P.DEPARTMENT_SALARY_SUMMARY_SQL),
    (P.salary_ranks, P.SALARY_RANKS_SQL), (P.salary_dense_ranks, P.SALARY_DENSE_RANKS_SQL),
    (P.salary_cume_dist, P.SALARY_CUME_DIST_SQL), (P.department_mean_salary, P.DEPARTMENT_MEAN_SQL),
    (P.top_paid, P.TOP_PAID_SQL),
]
STAFF = [
    (S.employee_department_pairs, S.EMPLOYEE_DEPARTMENT_PAIRS_SQL),
    (S.all_employees_and_departments, S.ALL_EMPLOYEES_AND_DEPARTMENTS_SQL),
    (S.employees_with_department, S.EMPLOYEES_WITH_DEPARTMENT_SQL),
    (S.departments_with_staff, S.DEPARTMENTS_WITH_STAFF_SQL),
    (S.employees_in_known_department, S.EMPLOYEES_IN_KNOWN_DEPARTMENT_SQL),
    (S.employees_without_department, S.EMPLOYEES_WITHOUT_DEPARTMENT_SQL),
    (S.superiors, S.DIRECT_SUPERIORS_SQL),
    (S.resolved_department_ids, S.RESOLVED_DEPARTMENT_IDS_SQL),
    (S.pairs_by_comma_join, S.EMPLOYEE_DEPARTMENT_PAIRS_SQL),
    (S.pairs_by_join_on, S.EMPLOYEE_DEPARTMENT_PAIRS_SQL),
    (S.department_headcount, S.DEPARTMENT_HEADCOUNT_SQL),
    (S.employee_salary_ranks, S.EMPLOYEE_SALARY_RANKS_SQL),
    (S.management_chain, S.MANAGEMENT_CHAIN_SQL),
    (S.team_payroll, S.TEAM_PAYROLL_SQL),
]
FOLDERS = ["sf0.001", "odd"]


def _dir(root, folder):
    d = os.path.join(root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables")
    return d


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", PAYROLL, ids=[c[0].__name__ for c in PAYROLL])
def test_payroll_matches_duckdb(spark, data_root, folder, query, sql):
    d = _dir(data_root, folder)
    assert_same_rows(query(spark, d), d, ["payroll"], sql)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", STAFF, ids=[c[0].__name__ for c in STAFF])
def test_staff_matches_duckdb(spark, data_root, folder, query, sql):
    d = _dir(data_root, folder)
    assert_same_rows(query(spark, d), d, ["employee", "department"], sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_formatted_names_match_duckdb(spark, data_root, folder):
    d = _dir(data_root, folder)
    assert_same_rows(N.uppercase_names(spark, d), d, ["person_names"], N.UPPERCASE_NAMES_SQL)
    assert_same_rows(N.capitalized_names(spark, d), d, ["person_names"], N.CAPITALIZED_NAMES_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_name_keys_match_python(spark, data_root, folder):
    d = _dir(data_root, folder)
    got = {r["Seqno"]: r["name_key"] for r in N.name_keys(spark, d).collect()}
    rows = duckdb.sql(f"SELECT Seqno, Name FROM '{d}/person_names.parquet'").fetchall()
    assert got == {s: (None if n is None else " ".join(n.split()).lower()) for s, n in rows}


def _payroll_rows(d):
    return duckdb.sql(f"SELECT employee_name, department, salary FROM '{d}/payroll.parquet'").fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_row_numbers_are_a_salary_ordered_permutation(spark, data_root, folder):
    d = _dir(data_root, folder)
    rows = P.salary_row_numbers(spark, d).collect()
    assert len(rows) == len(_payroll_rows(d))
    by_dept: dict = {}
    for r in rows:
        by_dept.setdefault(r["department"], []).append((r["row_number"], r["salary"]))
    for numbered in by_dept.values():
        numbered.sort()
        assert [n for n, _ in numbered] == list(range(1, len(numbered) + 1))
        salaries = [(s is not None, s or 0) for _, s in numbered]
        assert salaries == sorted(salaries)


@pytest.mark.parametrize("folder", FOLDERS)
def test_halves_split_at_ceiling(spark, data_root, folder):
    d = _dir(data_root, folder)
    rows = P.salary_halves(spark, d).collect()
    by_dept: dict = {}
    for r in rows:
        by_dept.setdefault(r["department"], []).append((r["salary"], r["ntile"]))
    for values in by_dept.values():
        k = len(values)
        assert sum(1 for _, t in values if t == 1) == (k + 1) // 2
        ordered = sorted(values, key=lambda v: ((v[0] is not None), v[0] or 0, v[1]))
        assert [t for _, t in ordered] == sorted(t for _, t in ordered)


def test_distinct_estimates_within_three_deviations(spark, data_root):
    d = _dir(data_root, "sf0.01")
    got = P.salary_estimates(spark, d).first()
    exact = duckdb.sql(f"SELECT count(DISTINCT salary), count(DISTINCT employee_name) "
                       f"FROM '{d}/payroll.parquet'").fetchall()[0]
    assert abs(got["approx_salaries"] - exact[0]) <= 0.15 * exact[0]
    assert abs(got["approx_names"] - exact[1]) <= 0.15 * exact[1]


def test_sql_joins_match_the_same_texts_as_the_join_operator(spark, tmp_path):
    staff = [(1, "20"), (2, " 020 "), (3, "20\n"), (4, "20\t"), (5, None), (6, "x")]
    spark.createDataFrame(staff, "emp_id int, emp_dept_id string").write.parquet(str(tmp_path / "employee.parquet"))
    spark.createDataFrame([("Sales", 20)], "dept_name string, dept_id long").write.parquet(str(tmp_path / "department.parquet"))
    views = spark.catalog.listTables()
    joins = [join(spark, str(tmp_path)) for join in (S.employee_department_pairs, S.pairs_by_comma_join, S.pairs_by_join_on)]
    assert [sorted(r.emp_id for r in df.collect()) for df in joins] == [[1, 2]] * 3
    assert spark.catalog.listTables() == views
