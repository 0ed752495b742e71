"""Employee (``staff``) jobs: current employees, reports and XML publications.

The ``staff`` table holds employee deliveries from several load batches.  Most
jobs work on *current* employees (``operators.current.current_staff``) and
group departments under the workspace collation: case and trailing spaces
are ignored, NULL is one group, and the group is named by its lower-case,
right-trimmed spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import ci_key, code_points
from tablewright.functions.tsql import (
    char_code,
    concat_propagate,
    concat_skip_nulls,
    exact_mean_truncated,
    format_n2,
)
from tablewright.operators.current import current_staff
from tablewright.operators.relational import inline_rows, lookup_join, top_n_per_group
from tablewright.operators.xml_publish import ordered_fragments, path_element, rows_as_xml
from tablewright.plans.sqlparts import CURRENT_STAFF_CTE, dept_key, truncated_mean, xml_attr, xml_elem
from tablewright.sources.sinks import write_table
from tablewright.sources.tables import load, new_run_dir

def salary_order() -> list[F.Column]:
    """Salary descending with NULLs last, ties by lower id."""
    return [F.col("salary").desc_nulls_last(), F.col("id").asc()]


def _staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "staff")


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_staff(_staff(spark, tables_dir))


def salary_level(salary) -> F.Column:
    """Salary band: Senior from 100,000, Mid-Level from 70,000, else Junior (NULL too)."""
    s = F.col(salary) if isinstance(salary, str) else salary
    return F.when(s >= 100000, "Senior").when(s >= 70000, "Mid-Level").otherwise("Junior")


# ---------------------------------------------------------------- reports


def department_xml_report(current: DataFrame) -> DataFrame:
    """Per department: count, exact truncated mean salary and top three as XML."""
    dept = current.withColumn("department", ci_key("department"))
    stats = dept.groupBy("department").agg(
        F.count(F.lit(1)).alias("total_employees"),
        F.sum("salary").alias("__sum"),
        F.count("salary").alias("__n"),
    )
    fragment = path_element("Employee", [("@Name", F.col("name")), ("@Email", F.col("email")), ("@Salary", F.col("salary"))])
    top = ordered_fragments(dept, ["department"], salary_order(), fragment, limit=3, out="top_employees")
    joined = stats.join(top, stats["department"].eqNullSafe(top["department"]), "left")
    return joined.select(
        stats["department"],
        F.col("total_employees"),
        exact_mean_truncated(F.col("__sum"), F.col("__n"), 6).alias("average_salary"),
        F.col("top_employees"),
    )


def staff_department_xml_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department report: employee count, exact average salary and top three employees as XML."""
    return department_xml_report(_current(spark, tables_dir))


def staff_top_n_per_department(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` best-paid current employees per department (ties by lower id)."""
    cur = _current(spark, tables_dir).withColumn("department", ci_key("department"))
    ranked = top_n_per_group(cur, ["department"], salary_order(), n)
    return ranked.select("department", F.col("rank").cast("int"), "id", "name", "salary")


def staff_department_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every department (from all deliveries) with the sorted ids of its current employees."""
    staff = _staff(spark, tables_dir)
    departments = staff.select(ci_key("department").alias("department")).distinct()
    members = (
        current_staff(staff)
        .select(ci_key("department").alias("department"), "id")
        .groupBy("department")
        .agg(F.array_sort(F.collect_list("id")).alias("member_ids"))
    )
    joined = departments.join(members, departments["department"].eqNullSafe(members["department"]), "left")
    ids = F.coalesce(F.col("member_ids"), F.array().cast("array<bigint>"))
    return joined.select(departments["department"], ids.alias("member_ids"), F.size(ids).cast("long").alias("member_count"))


def staff_salary_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current employees per department and salary band."""
    cur = _current(spark, tables_dir)
    return (
        cur.select(ci_key("department").alias("department"), salary_level("salary").alias("level"))
        .groupBy("department", "level")
        .agg(F.count(F.lit(1)).alias("employees"))
    )


def staff_collated_filter(spark: SparkSession, tables_dir: str, department: str = "Engineering") -> DataFrame:
    """All delivered rows of one department under the case- and trailing-space-insensitive collation."""
    staff = _staff(spark, tables_dir)
    return staff.where(ci_key("department") == ci_key(F.lit(department)))


def staff_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An employee sentence built with NULL-skipping ``CONCAT`` and NULL-propagating ``+``."""
    staff = _staff(spark, tables_dir)
    parts = [F.lit("Employee: "), F.col("name"), F.lit(" works in "), F.col("department")]
    return staff.select(
        "id", "batch_id", concat_skip_nulls(*parts).alias("joined"), concat_propagate(*parts).alias("plus_joined")
    )


def staff_text_layout_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A multi-line, tab-separated block per delivered row built from character codes."""
    staff = _staff(spark, tables_dir)
    tab, lf, cr = char_code(F.lit(9)), char_code(F.lit(10)), char_code(F.lit(13))
    block = concat_skip_nulls(
        F.lit("ID:"), tab, F.col("id"), lf,
        F.lit("Name:"), tab, F.col("name"), cr, lf,
        F.lit("Department:"), tab, F.col("department"),
    )
    return staff.select("id", "batch_id", block.alias("block"))


# Department codes used by the lookup join, as literal rows (name, code).
DEPARTMENT_CODES = [
    ("Engineering", "ENG"),
    ("Sales", "SAL"),
    ("Finance", "FIN"),
    ("Operations", "OPS"),
    ("Support", "SUP"),
]


def department_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current employees joined to the inline department-code lookup."""
    cur = _current(spark, tables_dir)
    lookup = inline_rows(spark, DEPARTMENT_CODES, "lookup_department string, code string")
    joined = lookup_join(cur, lookup, ci_key(cur["department"]), ci_key(lookup["lookup_department"]))
    return joined.select("id", "department", "code")


# ---------------------------------------------------------------- XML


def auto_element(table: str = "staff") -> F.Column:
    """One element named after the table, with its columns as attributes."""
    return path_element(table, [("@ID", F.col("id")), ("@Name", F.col("name")), ("@Email", F.col("email")),
                                ("@Department", F.col("department")), ("@Salary", F.col("salary"))])


def staff_xml_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current employee as one ``<staff .../>`` element with attributes."""
    return _current(spark, tables_dir).select("id", auto_element("staff").alias("xml"))


def directory_columns(current: DataFrame) -> DataFrame:
    """The directory's columns, named by their place in a directory entry."""
    return current.select(
        "id",
        F.col("id").alias("@EmployeeID"),
        concat_skip_nulls(F.lit("Employee: "), F.col("name"), F.lit(" works in "), F.col("department")).alias("Description"),
        F.col("name").alias("Contact/Name"),
        F.col("email").alias("Contact/Email"),
        F.col("department").alias("Position/Department"),
        F.concat(F.lit("$"), F.coalesce(format_n2("salary"), F.lit(""))).alias("Position/Salary"),
    )


def directory(current: DataFrame) -> DataFrame:
    """One directory entry per employee."""
    return rows_as_xml(directory_columns(current), "Employee", keep=["id"])


def staff_directory_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee directory as a table whose columns are named by their XML paths, for use in other layouts."""
    return directory_columns(_current(spark, tables_dir)).drop("id")


def staff_xml_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee directory in XML whose nesting follows the column aliases."""
    return directory(_current(spark, tables_dir))


def raw_engineering_element() -> F.Column:
    return path_element("EngineeringEmployee", [
        ("ID", F.col("id")), ("Name", F.col("name")), ("Email", F.col("email")), ("Department", F.col("department")),
        ("Salary", F.col("salary"))])


def engineering_raw(current: DataFrame, department: str = "Engineering") -> DataFrame:
    kept = current.where(ci_key("department") == ci_key(F.lit(department)))
    return kept.select("id", raw_engineering_element().alias("xml"))


def staff_engineering_xml_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engineering employees as raw elements whose children are the columns."""
    return engineering_raw(_current(spark, tables_dir))


def nested_employee_element() -> F.Column:
    return path_element("Employee", [
        ("@ID", F.col("id")), ("PersonalInfo/@FullName", F.col("name")), ("PersonalInfo/@Email", F.col("email")),
        ("EmploymentInfo/@Salary", F.col("salary")), ("EmploymentInfo/@Level", salary_level("salary"))])


def nested_report(current: DataFrame) -> DataFrame:
    """One element per employee with its department's head count.

    The head counts are written first: Spark then knows their size and, while
    they are few, sends them to the employees instead of moving every employee
    to its department.
    """
    dept = current.withColumn("department", ci_key("department"))
    counts = write_table(dept.groupBy("department").agg(F.count(F.lit(1)).alias("department_count")),
                         f"{new_run_dir(current.sparkSession, 'nested_report')}/head_counts")
    rows = dept.select("department", "id", salary_level("salary").alias("level"),
                       nested_employee_element().alias("employee_xml"))
    joined = rows.join(counts, rows["department"].eqNullSafe(counts["department"]), "inner")
    return joined.select(rows["department"], "department_count", "id", "level", "employee_xml")


def staff_nested_xml_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current employee as a nested element with its department's head count and band."""
    return nested_report(_current(spark, tables_dir))


def root_document_fragment() -> F.Column:
    return path_element("Employee", [
        ("@EmployeeID", F.col("id")), ("FullName", F.col("name")), ("EmailAddress", F.col("email")),
        ("Department", F.col("department")), ("Salary", F.col("salary"))])


def staff_data_loss_counts(staff: DataFrame) -> DataFrame:
    """Rows the declared employee schema would reject or damage, per column."""
    limits = {"name": 100, "email": 255, "department": 50}
    checks = []
    for column in ["id", "name", "email", "department", "salary"]:
        nulls = F.count_if(F.col(column).isNull())
        if column in limits:
            over = F.count_if(code_points(column) > limits[column])
        else:
            over = F.lit(0).cast("long")
        if column == "id":
            out = F.count_if((F.col("id") < -(2**31)) | (F.col("id") > 2**31 - 1))
        elif column == "salary":
            out = F.count_if(F.col("salary").isNotNull() & F.col("salary").try_cast("decimal(12,2)").isNull())
        else:
            out = F.lit(0).cast("long")
        checks.append(F.struct(F.lit(column).alias("column_name"), nulls.alias("null_rows"),
                               over.alias("over_length_rows"), out.alias("out_of_range_rows")))
    return staff.agg(F.array(*checks).alias("c")).select(F.inline("c"))


def staff_data_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count delivered rows the declared employee schema would reject or damage."""
    return staff_data_loss_counts(_staff(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)


_LEVEL_SQL = "CASE WHEN salary >= 100000 THEN 'Senior' WHEN salary >= 70000 THEN 'Mid-Level' ELSE 'Junior' END"

DEPARTMENT_XML_REPORT_SQL = f"""
{CURRENT_STAFF_CTE},
k AS (SELECT {dept_key()} AS department, id, name, email, salary,
             row_number() OVER (PARTITION BY {dept_key()} ORDER BY salary DESC NULLS LAST, id) AS rn FROM cur)
SELECT department, count(*) AS total_employees,
       {truncated_mean('salary', 2)} AS average_salary,
       string_agg('<Employee' || {xml_attr('Name', 'name')} || {xml_attr('Email', 'email')}
                  || {xml_attr('Salary', 'salary::VARCHAR')} || '/>', '' ORDER BY rn) FILTER (WHERE rn <= 3)
         AS top_employees
FROM k GROUP BY department
"""

TOP_N_PER_DEPARTMENT_SQL = f"""
{CURRENT_STAFF_CTE}
SELECT * FROM (
  SELECT {dept_key()} AS department,
         CAST(row_number() OVER (PARTITION BY {dept_key()} ORDER BY salary DESC NULLS LAST, id) AS INTEGER) AS rank,
         id, name, salary FROM cur) WHERE rank <= 3
"""

DEPARTMENT_MEMBERS_SQL = f"""
{CURRENT_STAFF_CTE},
depts AS (SELECT DISTINCT {dept_key()} AS department FROM staff),
m AS (SELECT {dept_key()} AS department, list(id ORDER BY id) AS ids FROM cur GROUP BY 1)
SELECT depts.department, coalesce(m.ids, []::BIGINT[]) AS member_ids,
       CAST(len(coalesce(m.ids, []::BIGINT[])) AS BIGINT) AS member_count
FROM depts LEFT JOIN m ON depts.department IS NOT DISTINCT FROM m.department
"""

SALARY_BANDS_SQL = f"""
{CURRENT_STAFF_CTE}
SELECT {dept_key()} AS department, {_LEVEL_SQL} AS level, count(*) AS employees FROM cur GROUP BY 1, 2
"""

COLLATED_FILTER_SQL = f"""
SELECT * FROM staff WHERE {dept_key()} = 'engineering'
"""

DESCRIPTIONS_SQL = """
SELECT id, batch_id,
       'Employee: ' || coalesce(name, '') || ' works in ' || coalesce(department, '') AS joined,
       'Employee: ' || name || ' works in ' || department AS plus_joined
FROM staff
"""

TEXT_LAYOUT_BLOCK_SQL = """
SELECT id, batch_id,
       'ID:' || chr(9) || coalesce(id::VARCHAR, '') || chr(10) || 'Name:' || chr(9) || coalesce(name, '')
       || chr(13) || chr(10) || 'Department:' || chr(9) || coalesce(department, '') AS block
FROM staff
"""

DEPARTMENT_LOOKUP_JOIN_SQL = f"""
{CURRENT_STAFF_CTE},
lookup(dname, code) AS (VALUES ('Engineering', 'ENG'), ('Sales', 'SAL'), ('Finance', 'FIN'),
                               ('Operations', 'OPS'), ('Support', 'SUP'))
SELECT id, department, code FROM cur JOIN lookup ON {dept_key()} = lower(dname)
"""

XML_AUTO_SQL = f"""
{CURRENT_STAFF_CTE}
SELECT id, '<staff' || {xml_attr('ID', 'id::VARCHAR')} || {xml_attr('Name', 'name')} || {xml_attr('Email', 'email')}
           || {xml_attr('Department', 'department')} || {xml_attr('Salary', 'salary::VARCHAR')} || '/>' AS xml
FROM cur
"""

XML_DIRECTORY_SQL = f"""
{CURRENT_STAFF_CTE}
SELECT id,
  '<Employee' || {xml_attr('EmployeeID', 'id::VARCHAR')} || '>'
  || {xml_elem('Description', "'Employee: ' || coalesce(name, '') || ' works in ' || coalesce(department, '')")}
  || coalesce('<Contact>' || coalesce({xml_elem('Name', 'name')}, '') || coalesce({xml_elem('Email', 'email')}, '')
              || '</Contact>' || CASE WHEN name IS NULL AND email IS NULL THEN NULL ELSE '' END, '')
  || '<Position>' || coalesce({xml_elem('Department', 'department')}, '')
  || {xml_elem('Salary', "'$' || coalesce(format('{:,.2f}', round(salary, 2)), '')")} || '</Position>'
  || '</Employee>' AS xml
FROM cur
"""

ENGINEERING_XML_RAW_SQL = f"""
{CURRENT_STAFF_CTE}
SELECT id, '<EngineeringEmployee>' || coalesce({xml_elem('ID', 'id::VARCHAR')}, '')
  || coalesce({xml_elem('Name', 'name')}, '') || coalesce({xml_elem('Email', 'email')}, '')
  || coalesce({xml_elem('Department', 'department')}, '') || coalesce({xml_elem('Salary', 'salary::VARCHAR')}, '')
  || '</EngineeringEmployee>' AS xml
FROM cur WHERE {dept_key()} = 'engineering'
"""

NESTED_XML_REPORT_SQL = f"""
{CURRENT_STAFF_CTE},
k AS (SELECT *, {dept_key()} AS dk, {_LEVEL_SQL} AS level FROM cur)
SELECT dk AS department, count(*) OVER (PARTITION BY dk) AS department_count, id, level,
  '<Employee' || {xml_attr('ID', 'id::VARCHAR')} || '><PersonalInfo' || {xml_attr('FullName', 'name')}
  || {xml_attr('Email', 'email')} || '/><EmploymentInfo' || {xml_attr('Salary', 'salary::VARCHAR')}
  || {xml_attr('Level', 'level')} || '/></Employee>' AS employee_xml
FROM k
"""

DATA_LOSS_SQL = """
SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows, 0::BIGINT AS over_length_rows,
       count(*) FILTER (WHERE id < -2147483648 OR id > 2147483647) AS out_of_range_rows FROM staff
UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL), count(*) FILTER (WHERE length(name) > 100), 0 FROM staff
UNION ALL SELECT 'email', count(*) FILTER (WHERE email IS NULL), count(*) FILTER (WHERE length(email) > 255), 0 FROM staff
UNION ALL SELECT 'department', count(*) FILTER (WHERE department IS NULL),
                 count(*) FILTER (WHERE length(department) > 50), 0 FROM staff
UNION ALL SELECT 'salary', count(*) FILTER (WHERE salary IS NULL), 0, 0 FROM staff
"""
