"""Small relational jobs: typed ingestion of delimited and JSON text,
projections, filters, sorts, joins and SQL over views and catalog tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.operators.broadcast import broadcast_if_small
from trafficlens.sources import catalog
from trafficlens.sources.delimited import delimited_to_records, delimited_with_schema
from trafficlens.sources.files import CORRUPT_COLUMN, is_json_object
from trafficlens.tables import read_table, table_path


@dataclass
class Student:
    """A pipe-separated student line ``id|name|phone|email``."""
    id: int
    name: str
    phone: str
    email: str


# Placeholder names a data entry tool writes for a missing name.
BLANK_NAMES = ["", "NULL"]

# A people record as JSON: {"name": ..., "age": ...}; other keys ignored.
PERSON = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

# A purchase record as the payment exports describe it.
PURCHASE = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("amount_paid", T.DoubleType()),
])


def parse_students(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Student records and rejected lines from ``id|name|phone|email`` text."""
    return delimited_to_records(lines, "|", Student, line_col)


def parse_people(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``[name, age]`` for each line that is one JSON object; empty and
    malformed lines are left out."""
    parsed = lines.where(is_json_object(F.col(line_col))).select(F.from_json(
        F.col(line_col), PERSON,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}).alias("p"))
    return parsed.where(F.col("p").isNotNull() & F.col(f"p.{CORRUPT_COLUMN}").isNull()).select(
        "p.name", "p.age")


def bind_to_record(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df`` by column name to ``schema``, failing before any row is
    produced when a column is missing or cannot be read without loss."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for {schema.simpleString()}: {missing}")
    lossy = [f"{f.name}: {df.schema[f.name].dataType.simpleString()} as {f.dataType.simpleString()}"
             for f in schema.fields if not _widens(df.schema[f.name].dataType, f.dataType)]
    if lossy:
        raise ValueError(f"columns that cannot be read without loss: {lossy}")
    return df.to(schema)


def _widens(given: T.DataType, wanted: T.DataType) -> bool:
    """Whether every value of one type is a value of the other."""
    whole = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]
    if given == wanted or isinstance(given, T.NullType):
        return True
    if given in whole:
        return wanted in whole[whole.index(given):] or (wanted == T.DoubleType() and given != T.LongType())
    return given == T.FloatType() and wanted == T.DoubleType()


# Queries over stored tables -------------------------------------------------

def _students(spark: SparkSession, base_dir: str) -> DataFrame:
    records, _ = parse_students(read_table(spark, base_dir, "students"))
    return records


def _people(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_people(read_table(spark, base_dir, "people"))


def students_as_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return _students(spark, base_dir)


def students_with_runtime_schema(spark: SparkSession, base_dir: str, sep: str = "|",
                                 schema: str = "id int, name string, phone string") -> DataFrame:
    struct = spark.createDataFrame([], schema).schema
    records, _ = delimited_with_schema(read_table(spark, base_dir, "students"), sep, struct)
    return records


def students_with_blank_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return _students(spark, base_dir).where(F.col("name").isin(*BLANK_NAMES))


def students_named_with(spark: SparkSession, base_dir: str, prefix: str = "M") -> DataFrame:
    return _students(spark, base_dir).where(F.col("name").startswith(F.lit(prefix)))


def student_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return _students(spark, base_dir).select(F.col("name").alias("student_name"))


def students_by_name_then_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return _students(spark, base_dir).orderBy(F.col("name").asc(), F.col("id").asc())


def students_by_name_then_id_desc(spark: SparkSession, base_dir: str) -> DataFrame:
    return _students(spark, base_dir).orderBy(F.col("name").asc(), F.col("id").desc())


def students_sharing_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ordered pair of student records with the same id (a record
    pairs with itself)."""
    s = _students(spark, base_dir)
    a = s.select(*[F.col(c).alias(f"a_{c}") for c in s.columns])
    b = s.select(*[F.col(c).alias(f"b_{c}") for c in s.columns])
    return a.join(b, F.col("a_id") == F.col("b_id"))


def people_with_age_plus_ten(spark: SparkSession, base_dir: str) -> DataFrame:
    return _people(spark, base_dir).withColumn("age2", F.col("age") + 10)


def people_older_than(spark: SparkSession, base_dir: str, threshold: int = 19) -> DataFrame:
    return _people(spark, base_dir).where(F.col("age") > threshold).select("name", "age")


def people_per_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return _people(spark, base_dir).groupBy("age").count()


def people_over_threshold_sql(spark: SparkSession, base_dir: str, threshold: int = 30) -> DataFrame:
    """SQL text over a temporary view, the threshold passed as a parameter."""
    _people(spark, base_dir).createOrReplaceTempView("people")
    return spark.sql("SELECT name, age FROM people WHERE age > :threshold",
                     args={"threshold": threshold})


def purchased_items(spark: SparkSession, base_dir: str) -> DataFrame:
    bound = bind_to_record(read_table(spark, base_dir, "payments"), PURCHASE)
    return bound.select(F.col("item_id").alias("value"))


def user_colors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "users").select("name", "favorite_color")


def register_employees(spark: SparkSession, base_dir: str, name: str = "emp") -> DataFrame:
    return catalog.register_parquet_table(spark, name, table_path(base_dir, "employees"))


def employee_pay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number, name and salary from catalog table ``emp``."""
    register_employees(spark, base_dir)
    return spark.sql("SELECT empno, ename, sal FROM emp")


def employees_with_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Inner join on deptno: each employee with a known department and its
    name. The department side is broadcast only after its size is checked."""
    depts = broadcast_if_small(departments.select("deptno", "dname"))
    return employees.join(depts, "deptno").select("empno", "ename", "deptno", "dname")


def departments_over_jdbc(spark: SparkSession, table: str = "DEPT", partitions: int = 4) -> DataFrame:
    """The department table read over JDBC in ``partitions`` parallel
    queries split on deptno ranges; connection settings come from the
    session configuration."""
    from trafficlens.sources.jdbc import lowercase_columns, read_table_parallel, settings_from_conf
    df = read_table_parallel(spark, settings_from_conf(spark), table, "deptno", partitions)
    return lowercase_columns(df).select("deptno", "dname", "loc")


def employees_with_department_names(spark: SparkSession, base_dir: str,
                                    dept_table: str = "DEPT") -> DataFrame:
    """Catalog employees joined to the department table in the database."""
    employees = register_employees(spark, base_dir)
    return employees_with_department(employees, departments_over_jdbc(spark, dept_table))
