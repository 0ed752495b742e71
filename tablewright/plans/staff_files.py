"""Handing employees over as XML files and loading such files again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.current import current_staff
from tablewright.plans.sqlparts import CURRENT_STAFF_CTE
from tablewright.sources.sinks import write_table
from tablewright.sources.tables import load, new_run_dir

ROOT, ROW = "Employees", "Employee"
# What a file holds per employee: an attribute and child elements, in this order.
FILE_SCHEMA = "_EmployeeID bigint, FullName string, EmailAddress string, Department string, Salary decimal(12,2)"
COLUMNS = ["id", "name", "email", "department", "salary"]
# XML 1.0 has no way to write these characters, not even as references.
NOT_IN_XML = r"[^\x09\x0A\x0D\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def write_employee_files(employees: DataFrame, folder: str) -> bool:
    """Write employees as XML documents, one per file, to ``<folder>/files``; the rest goes to ``<folder>/quarantine``.

    Each file is a document of its own with an ``Employees`` root.  A NULL value has no element and empty text an empty
    one.  Employees with a character that XML cannot carry are quarantined.  Returns whether any file was written.
    """
    texts = F.concat_ws("", "name", "email", "department")
    unfit = texts.rlike(NOT_IN_XML)
    employees.where(unfit).select(*COLUMNS).write.parquet(f"{folder}/quarantine")
    names = [part.split()[0] for part in FILE_SCHEMA.split(", ")]
    rows = employees.where(~unfit).select(*[F.col(c).alias(n) for c, n in zip(COLUMNS, names)])
    if rows.isEmpty():
        return False
    # Ranges by id leave the first partition filled, which always gets a file.
    rows.repartitionByRange("_EmployeeID").write.option("rootTag", ROOT).option("rowTag", ROW).xml(f"{folder}/files")
    return True


def read_employee_files(spark: SparkSession, folder: str) -> DataFrame:
    """Employees from XML files, every character of their values kept.  Files of any size are read in parts."""
    rows = spark.read.schema(FILE_SCHEMA).option("rowTag", ROW).option("ignoreSurroundingSpaces", False).option(
        "mode", "FAILFAST").xml(folder)
    return rows.toDF(*COLUMNS)


def staff_document_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all current employees as XML files and load them from these files alone."""
    out = new_run_dir(spark, "staff_document_reload")
    current = write_table(current_staff(load(spark, tables_dir, "staff")), f"{out}/current")
    if not write_employee_files(current, out):
        return current.select(*COLUMNS).limit(0)
    return read_employee_files(spark, f"{out}/files")


# ---------------------------------------------------------------- reference SQL (DuckDB)

DOCUMENT_RELOAD_SQL = f"""{CURRENT_STAFF_CTE}
SELECT id, name, email, department, salary FROM cur
WHERE NOT regexp_matches(concat_ws('', name, email, department), '{NOT_IN_XML}')
"""
