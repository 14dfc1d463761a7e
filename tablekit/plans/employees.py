"""Jobs over the HR export (``employees``): group totals, rankings, pivots, NULL
handling, casts, case swapping and typed inserts.

An exported row may appear twice, identical; rows sharing an ``employee_id`` are such
copies, so "count repeated rows once" is a dedup on that one key, which shuffles a
single long instead of every column.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tablekit.catalog import tables
from tablekit.functions import generate as gen
from tablekit.functions.cleaning import fill_subset, impute_mean, label
from tablekit.functions.text import swap_case
from tablekit.operators import aggregate, relational as rel
from tablekit.operators.relational import map_rows
from tablekit.operators.window import nth_highest, rank_by_value
from tablekit.session import read_table, scratch_database, scratch_path
from tablekit.sinks.files import file_inventory, write


def _employees(spark, root):
    return read_table(spark, root, "employees")


def _distinct(spark, root):
    return _employees(spark, root).dropDuplicates(["employee_id"])


def employee_salary_totals(spark, root):
    """Headcount, salary and bonus totals per department and state."""
    e = _distinct(spark, root)
    return aggregate.aggregate(e, ["department", "state"], {
        "headcount": F.count(F.lit(1)),
        "total_salary": F.sum("salary"),
        "total_bonus": F.sum("bonus"),
    })


def employee_salary_stats(spark, root):
    """Highest, lowest and mean salary and mean age per department."""
    e = _distinct(spark, root)
    return aggregate.aggregate(e, ["department"], {
        "max_salary": F.max("salary"),
        "min_salary": F.min("salary"),
        "avg_salary": F.avg("salary"),
        "avg_age": F.avg("age"),
    })


def employee_second_highest_salary(spark, root, n: int = 2):
    """Every employee earning the second-highest distinct salary of their state."""
    e = _distinct(spark, root)
    return nth_highest(e, ["state"], "salary", n).select("state", "employee_id", "employee_name", "department", "salary")


def employee_salary_ranks(spark, root):
    """Rank, dense rank and row number by salary within each state."""
    e = _distinct(spark, root).select("employee_id", "state", "salary")
    return rank_by_value(e, ["state"], "salary", ["employee_id"], descending=True,
                         rank_name="salary_rank", dense_name="dense_salary_rank", row_number_name="row_number")


def employee_salary_pivot(spark, root):
    """Salary and bonus totals with one column pair per state, a row per department.  Rows
    without a state are left out.  Spark ignores the case of column names, so of
    states that differ only in case the later ones are numbered (NY_salary, ny_2_salary)."""
    e = _distinct(spark, root).where("state IS NOT NULL")
    states = aggregate.distinct_values(e, "state")
    table = aggregate.pivot_sum(e, "department", "state", states, {"salary": "salary", "bonus": "bonus"})
    seen = Counter()
    names = ["department"]
    for state in states:
        seen[state.lower()] += 1
        number = seen[state.lower()]
        names += [f"{state if number == 1 else f'{state}_{number}'}_{measure}" for measure in ("salary", "bonus")]
    return table.toDF(*names)


# Two-letter state codes with their full names; any other code is 'Unknown'.
STATE_NAMES = [("NY", "New York"), ("CA", "California")]


def employee_state_names(spark, root):
    """Each employee's state with its full name, 'Unknown' otherwise."""
    e = _employees(spark, root)
    return e.select("employee_id", "employee_name", "state",
                    label(F.col("state"), STATE_NAMES, "Unknown").alias("state_full_name"))


def employee_fill_mean_salary(spark, root):
    """Missing salaries replaced by the truncated mean salary."""
    return impute_mean(_employees(spark, root), ["salary"])


def employee_fill_missing(spark, root, bonus: int = 0, age: int = 23):
    """Missing bonus and age filled with fixed values, and age plus five."""
    filled = fill_subset(_employees(spark, root), {"bonus": bonus, "age": age})
    return filled.withColumn("age_plus_five", F.col("age") + 5)


def employee_name_swap_case(spark, root):
    """Employee names and departments with their case swapped per character."""
    e = _employees(spark, root)
    return e.select("employee_id", "employee_name",
                    swap_case("employee_name").alias("name_swapped"),
                    swap_case("department").alias("department_swapped"))


def employee_age_plus_five(spark, root):
    """Each employee row mapped to id, name and age plus five."""
    e = _employees(spark, root)
    return map_rows(e, {"employee_id": F.col("employee_id"), "employee_name": F.col("employee_name"),
                        "age": F.col("age") + 5})


def employee_duplicate_pairs(spark, root):
    """Pairs of distinct ids sharing name, department, state and salary (all non-NULL).
    The self-join is an equi-join on those four columns, so only rows of one group
    meet; the output is the pairs themselves."""
    e = _distinct(spark, root).where(
        F.col("employee_name").isNotNull() & F.col("department").isNotNull()
        & F.col("state").isNotNull() & F.col("salary").isNotNull()
    ).select("employee_id", "employee_name", "department", "state", "salary")
    left = e.alias("l")
    right = e.alias("r")
    keys = ["employee_name", "department", "state", "salary"]
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys] + [F.col("l.employee_id") < F.col("r.employee_id")]
    return left.join(right, cond, "inner").select(
        F.col("l.employee_id").alias("left_id"), F.col("r.employee_id").alias("right_id"),
        *[F.col(f"l.{k}").alias(k) for k in keys])


def employee_distinct_rows(spark, root):
    """Each distinct employee row once."""
    return rel.distinct_rows(_employees(spark, root))


def employee_coerced_filter(spark, root, age_text: str = "40"):
    """Rows whose age equals a number given as text; Spark casts the text to the
    column's type, and text that is not a number fails the job."""
    return _employees(spark, root).where(F.col("age") == F.lit(age_text))


def employee_salary_quantiles(spark, root):
    """Per state: salaries counted and median and 90th-percentile estimates."""
    e = _employees(spark, root)
    q = aggregate.approx_quantiles(e, ["state"], "salary", {"p50_salary": 0.5, "p90_salary": 0.9})
    return q.select("state", F.col("_tk_n").alias("employees"), "p50_salary", "p90_salary")


STAFF_COLUMNS = "employee_id bigint, name varchar(40), state char(2), salary int"


def employee_typed_insert(spark, root):
    """Employees inserted by position into a typed staff table and read back."""
    db = scratch_database(spark, "staff")
    tables.create_table(spark, db, "staff", STAFF_COLUMNS)
    src = _employees(spark, root).select("employee_id", "employee_name", "state", "salary")
    return tables.insert_by_position(src, db, "staff")


def employees_capped_files(spark, root, cap: int = 1000):
    """Employees written with a per-file row cap, listed per file."""
    path = write(_employees(spark, root), scratch_path(spark, "employees-capped"), max_records_per_file=cap)
    return file_inventory(spark, path).select("file_name", "rows")


def generate_fake_people(spark, root, seed: int = 7):
    """Seeded invented first and last names for each employee id."""
    ids = _employees(spark, root).select(F.col("employee_id").alias("id")).distinct()
    return ids.select(
        "id",
        gen.pick(F.col("id"), seed, "first", gen.FIRST_NAMES).alias("first_name"),
        gen.pick(F.col("id"), seed, "last", gen.LAST_NAMES).alias("last_name"),
    )


# ---------------------------------------------------------------- equivalent SQL (DuckDB)
# Each statement restates a job over the raw tables, registered as views by name.

SALARY_TOTALS_SQL = """
SELECT department, state, count(*) AS headcount,
       CAST(sum(salary) AS BIGINT) AS total_salary, CAST(sum(bonus) AS BIGINT) AS total_bonus
FROM (SELECT DISTINCT * FROM employees) GROUP BY department, state
"""

SALARY_STATS_SQL = """
SELECT department, max(salary) AS max_salary, min(salary) AS min_salary,
       avg(salary) AS avg_salary, avg(age) AS avg_age
FROM (SELECT DISTINCT * FROM employees) GROUP BY department
"""

SECOND_HIGHEST_SALARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees),
r AS (SELECT state, salary, dense_rank() OVER (PARTITION BY state ORDER BY salary DESC) AS rk
      FROM (SELECT DISTINCT state, salary FROM e WHERE salary IS NOT NULL))
SELECT e.state, e.employee_id, e.employee_name, e.department, e.salary
FROM e JOIN r ON e.state IS NOT DISTINCT FROM r.state AND e.salary = r.salary
WHERE r.rk = 2
"""

SALARY_RANKS_SQL = """
SELECT employee_id, state, salary,
       CAST(rank() OVER w AS INTEGER) AS salary_rank,
       CAST(dense_rank() OVER w AS INTEGER) AS dense_salary_rank,
       CAST(row_number() OVER (PARTITION BY state ORDER BY salary DESC NULLS LAST, employee_id) AS INTEGER) AS row_number
FROM (SELECT DISTINCT * FROM employees)
WINDOW w AS (PARTITION BY state ORDER BY salary DESC NULLS LAST)
"""

STATE_NAMES_SQL = """
SELECT employee_id, employee_name, state,
       CASE WHEN state = 'NY' THEN 'New York' WHEN state = 'CA' THEN 'California' ELSE 'Unknown' END AS state_full_name
FROM employees
"""

FILL_MEAN_SALARY_SQL = """
SELECT * REPLACE (coalesce(salary, (SELECT CAST(trunc(avg(salary)) AS BIGINT) FROM employees)) AS salary)
FROM employees
"""

FILL_MISSING_SQL = """
SELECT * REPLACE (coalesce(bonus, 0) AS bonus, coalesce(age, 23) AS age), coalesce(age, 23) + 5 AS age_plus_five
FROM employees
"""

AGE_PLUS_FIVE_SQL = "SELECT employee_id, employee_name, age + 5 AS age FROM employees"

DUPLICATE_PAIRS_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees
           WHERE employee_name IS NOT NULL AND department IS NOT NULL AND state IS NOT NULL AND salary IS NOT NULL)
SELECT l.employee_id AS left_id, r.employee_id AS right_id, l.employee_name, l.department, l.state, l.salary
FROM e l JOIN e r ON l.employee_name = r.employee_name AND l.department = r.department
  AND l.state = r.state AND l.salary = r.salary AND l.employee_id < r.employee_id
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM employees"

COERCED_FILTER_SQL = "SELECT * FROM employees WHERE age = 40"

TYPED_INSERT_SQL = """
SELECT employee_id, employee_name AS name, CASE WHEN state IS NULL THEN NULL ELSE rpad(state, 2, ' ') END AS state,
       CAST(salary AS INTEGER) AS salary
FROM employees
"""
