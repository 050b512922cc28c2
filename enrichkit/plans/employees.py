"""Employee and department extracts: tokenise, name, deduplicate and join strictly.

Both extracts are tokenised into maximal runs of letters, digits, space, '#',
underscore and apostrophe; any other character separates and empty fields vanish,
shifting later fields left.  A department id keeps its latest landed line.  The
employee-department join is strict: one employee whose department is unknown fails
the whole job, whatever action runs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.functions.text import FIELD_RUN_SPACED_PATTERN, extract_runs
from enrichkit.operators.lookups import latest_per_key, lookup
from enrichkit.operators.records import (named_fields, route_rejects, token_count_reason,
                                         unpivot_tokens, with_tokens)
from enrichkit.schemas import DEPARTMENT_FIELDS, EMPLOYEE_FIELDS, prefixed

ORDER = ["arrived_at", "file_path", "line_no"]
EMP_COLUMNS = prefixed(EMPLOYEE_FIELDS, "emp")
DEPT_COLUMNS = prefixed(DEPARTMENT_FIELDS, "dept")


def _tokens(lines: DataFrame, keep: list[str]) -> DataFrame:
    return with_tokens(lines.select(*keep, "line"), extract_runs("line", FIELD_RUN_SPACED_PATTERN))


def parse_employees(lines: DataFrame) -> DataFrame:
    """Employee tokens named emp_emp_id ... emp_emp_salary, with a reason for lines
    holding more tokens than names."""
    t = _tokens(lines, ["file_path", "line_no"])
    return t.select("file_path", "line_no", "line", *named_fields("tokens", EMP_COLUMNS),
                    token_count_reason("tokens", max_tokens=len(EMP_COLUMNS)).alias("reason"))


def parse_departments(lines: DataFrame) -> DataFrame:
    """Department tokens named dept_dept_id ... dept_dept_start_year, with a reason for lines holding more tokens than names."""
    t = _tokens(lines, ORDER)
    return t.select(*ORDER, "line", *named_fields("tokens", DEPT_COLUMNS),
                    token_count_reason("tokens", max_tokens=len(DEPT_COLUMNS)).alias("reason"))


def department_dimension(dept_lines: DataFrame) -> DataFrame:
    """One row per dept_dept_id: the latest landed department line."""
    good = parse_departments(dept_lines).where(F.col("reason").isNull())
    return latest_per_key(good, DEPT_COLUMNS[0], DEPT_COLUMNS[1:], ORDER)


def join_employees(emp_lines: DataFrame, dept_lines: DataFrame,
                   on_error: str = "reject") -> tuple[DataFrame, DataFrame | None]:
    """(employee rows with their department, quarantined over-long employee lines).

    ``on_error`` governs over-long lines; an unknown department always fails."""
    employees, bad = route_rejects(parse_employees(emp_lines), on_error, what="employee line")
    joined = lookup(employees.select(*EMP_COLUMNS), department_dimension(dept_lines),
                    "emp_emp_dept", "dept_dept_id", on_miss="error")
    quarantine = bad.select("file_path", "line_no", "line", "reason") if bad is not None else None
    return joined.select(*EMP_COLUMNS, *DEPT_COLUMNS), quarantine


def run_join_employees(emp_lines: DataFrame, dept_lines: DataFrame, path: str,
                       quarantine_path: str | None = None) -> None:
    """The employee join written as JSON lines, with its quarantine."""
    from enrichkit.sinks.writers import sink_json_lines
    rows, bad = join_employees(emp_lines, dept_lines)
    sink_json_lines(rows, path)
    if bad is not None and quarantine_path:
        sink_json_lines(bad, quarantine_path)


def employees_per_department(emp_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Head count per department after the strict join: rows (repeats included) and
    distinct employee ids."""
    rows, _ = join_employees(emp_lines, dept_lines)
    return rows.groupBy("dept_dept_id").agg(
        F.max("dept_dept_name").alias("dept_dept_name"),
        F.count(F.lit(1)).alias("employee_rows"),
        F.countDistinct("emp_emp_id").alias("employees"))


def employees_by_country_gender(emp_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Head count per employee country and gender after the strict join: rows (repeats
    included) and distinct employee ids.  When a line leaves the gender empty, its place
    holds the next field, which counts as no gender."""
    rows, _ = join_employees(emp_lines, dept_lines)
    gender = F.when(F.col("emp_emp_gender").isin("F", "M", "X"), F.col("emp_emp_gender"))
    return rows.groupBy(F.col("emp_emp_country").alias("country"), gender.alias("gender")).agg(
        F.count(F.lit(1)).alias("employee_rows"), F.countDistinct("emp_emp_id").alias("employees"))


def join_employees_positional(emp_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """Unnamed token lists joined on employee token 3 = department token 1 (exact
    text), output as the concatenated lists.  A missing token 3 or an unmatched key
    fails the job."""
    emp = _tokens(emp_lines, []).select(F.col("tokens").alias("emp_tokens"),
                                        F.get(F.col("tokens"), 2).alias("emp_key"))
    dept = _tokens(dept_lines, ORDER).select(*ORDER, F.col("tokens").alias("dept_tokens"),
                                              F.get(F.col("tokens"), 0).alias("dept_key"))
    dim = latest_per_key(dept.where(F.col("dept_key").isNotNull()), "dept_key", ["dept_tokens"], ORDER)
    joined = lookup(emp, dim, "emp_key", "dept_key", on_miss="error")
    return joined.select(F.concat("emp_tokens", "dept_tokens").alias("tokens"))


def distinct_employee_lines(emp_lines: DataFrame) -> DataFrame:
    """Each distinct employee line text once, with how many rows carry it."""
    return emp_lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies"))


def unpivot_employee_fields(emp_lines: DataFrame) -> DataFrame:
    """One (file_path, line_no, name, value) row per present employee token; tokens
    beyond the seventh give no row."""
    t = _tokens(emp_lines, ["file_path", "line_no"])
    return unpivot_tokens(t, "tokens", EMPLOYEE_FIELDS, ["file_path", "line_no"])


def department_rows_with_header(dept_lines: DataFrame) -> DataFrame:
    """The department header as one token list, plus one token list per line."""
    spark = dept_lines.sparkSession
    header = spark.range(1).select(F.array(*[F.lit(n) for n in DEPARTMENT_FIELDS]).alias("tokens"))
    rows = dept_lines.select(extract_runs("line", FIELD_RUN_SPACED_PATTERN).alias("tokens"))
    return header.unionByName(rows)


# --- the same results as DuckDB SQL over the tables as views (used by the tests) ----

_RUNS = "regexp_extract_all(line, '[0-9A-Za-z #_'']+')"
_EMP_SELECT = ", ".join(f"e.t[{i + 1}] AS {c}" for i, c in enumerate(EMP_COLUMNS))
_LATEST_DEPT = f"""SELECT t FROM (SELECT {_RUNS} AS t, row_number() OVER (PARTITION BY {_RUNS}[1]
    ORDER BY arrived_at DESC, file_path DESC, line_no DESC) AS rn FROM department_lines
    WHERE len({_RUNS}) <= 3) WHERE rn = 1"""

JOINED_EMPLOYEES_SQL = f"""
WITH e AS (SELECT {_RUNS} AS t FROM employee_lines WHERE len({_RUNS}) <= 7), d AS ({_LATEST_DEPT})
SELECT {_EMP_SELECT}, d.t[1] AS dept_dept_id, d.t[2] AS dept_dept_name, d.t[3] AS dept_dept_start_year
FROM e JOIN d ON e.t[3] = d.t[1]
"""

KEYED_DEPARTMENTS_SQL = f"SELECT t[1] AS key, [t[1], t[2], t[3]] AS tokens FROM ({_LATEST_DEPT})"

EMPLOYEES_PER_DEPARTMENT_SQL = f"""
SELECT dept_dept_id, max(dept_dept_name) AS dept_dept_name, count(*) AS employee_rows,
  count(DISTINCT emp_emp_id) AS employees
FROM ({JOINED_EMPLOYEES_SQL}) GROUP BY dept_dept_id
"""

POSITIONAL_EMPLOYEES_SQL = f"""
WITH e AS (SELECT {_RUNS} AS t FROM employee_lines),
d AS (SELECT t FROM (SELECT {_RUNS} AS t, row_number() OVER (PARTITION BY {_RUNS}[1]
      ORDER BY arrived_at DESC, file_path DESC, line_no DESC) AS rn FROM department_lines
      WHERE len({_RUNS}) >= 1) WHERE rn = 1)
SELECT list_concat(e.t, d.t) AS tokens FROM e JOIN d ON e.t[3] = d.t[1]
"""

DISTINCT_EMPLOYEE_LINES_SQL = "SELECT line, count(*) AS copies FROM employee_lines GROUP BY line"

UNPIVOTED_EMPLOYEE_FIELDS_SQL = f"""
WITH s AS (SELECT file_path, line_no, {_RUNS} AS t FROM employee_lines)
SELECT file_path, line_no, {list(EMPLOYEE_FIELDS)}[i] AS name, t[i] AS value
FROM s CROSS JOIN range(1, 8) AS r(i) WHERE i <= len(t)
"""

DEPARTMENT_ROWS_WITH_HEADER_SQL = f"""
SELECT {list(DEPARTMENT_FIELDS)} AS tokens
UNION ALL SELECT {_RUNS} AS tokens FROM department_lines
"""
