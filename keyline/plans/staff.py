"""Staff list jobs: salaries by id set, name codes, bonus defaults and presence labels."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.rows import fill_default, filter_by_ids, label_presence, recode_pairs
from keyline.sources.feeds import read_table

# Ordered name-code rules (name, lname, code) and the default code, as used by the
# employee name-code job.
NAME_CODE_RULES: list[tuple[str, str, str]] = [
    ("prkash", "mahali", "pkm"),
    ("pratik", "mahali", "pm"),
]
NAME_CODE_DEFAULT = "PKMM"


def staff(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "staff")


def salaries_for(st: DataFrame, ids: Iterable[int] | DataFrame) -> DataFrame:
    """Salaries of the staff rows whose id is in ``ids``, duplicates kept."""
    return filter_by_ids(st, "emp_id", ids).select("emp_id", "salary")


def salary_by_id_set(spark: SparkSession, base_dir: str, ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Salaries of a set of employees.

    Without ``ids`` these are the employees who have no bonus on the staff list.
    """
    st = staff(spark, base_dir)
    if ids is None:
        ids = staff(spark, base_dir).where(F.col("bonus").isNull()).select("emp_id")
    return salaries_for(st, ids)


def name_codes(st: DataFrame, rules: Sequence[tuple[str, str, str]] = NAME_CODE_RULES,
               default: str = NAME_CODE_DEFAULT) -> DataFrame:
    return st.select("emp_id", recode_pairs(F.col("name"), F.col("lname"), rules, default).alias("code"))


def name_code_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code of each employee's exact (name, lname) pair by the ordered rule list."""
    return name_codes(staff(spark, base_dir))


def optional_value_default(spark: SparkSession, base_dir: str, default: int = 0) -> DataFrame:
    """Each employee's bonus, or ``default`` when it is missing."""
    return staff(spark, base_dir).select(
        "emp_id", fill_default(F.col("bonus"), default).cast("int").alias("bonus_or_default"))


def optional_value_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """'Got a value: <bonus>' or 'No value found' per employee."""
    return staff(spark, base_dir).select("emp_id", label_presence(F.col("bonus")).alias("presence"))


# Reference SQL (DuckDB dialect) for the staff jobs with their default parameters.

SALARY_BY_ID_SET_SQL = """
SELECT emp_id, salary FROM staff WHERE emp_id IN (SELECT emp_id FROM staff WHERE bonus IS NULL)
"""

NAME_CODE_ASSIGNMENT_SQL = """
SELECT emp_id,
       CASE WHEN name = 'prkash' AND lname = 'mahali' THEN 'pkm'
            WHEN name = 'pratik' AND lname = 'mahali' THEN 'pm'
            ELSE 'PKMM' END AS code
FROM staff
"""

OPTIONAL_VALUE_DEFAULT_SQL = """
SELECT emp_id, coalesce(bonus, 0) AS bonus_or_default FROM staff
"""

OPTIONAL_VALUE_LABEL_SQL = """
SELECT emp_id, CASE WHEN bonus IS NOT NULL THEN 'Got a value: ' || CAST(bonus AS VARCHAR)
                    ELSE 'No value found' END AS presence
FROM staff
"""
