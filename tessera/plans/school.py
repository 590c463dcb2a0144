"""Jobs over a school's student records: documents, marks and table checks.

Children (phones, addresses, marks) are combined per student before they meet the
student rows, so arrays never repeat or multiply each other, and a student without
children gets null rather than an array holding an all-null element.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.common import scratch_path, stored
from tessera.operators import aggregates as agg
from tessera.operators import quality
from tessera.operators.joins import lookup_join
from tessera.sinks.files import write_documents
from tessera.sources.files import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def contact_details(phones: DataFrame) -> DataFrame:
    """Per student, the sorted distinct (type, phone_number, email) entries."""
    return agg.nest_children(phones, ["student_id"], ["type", "phone_number", "email"], "contact_detail")


def addresses(addrs: DataFrame) -> DataFrame:
    """Per student, the sorted distinct addresses with a nested location."""
    return agg.nest_children(addrs, ["student_id"], [
        "type", F.col("street_address").alias("address_line1"), "address_line_2", "city", "state",
        "country", "postal_code",
        F.struct("latitude", "longitude").alias("location")], "address")


def class_results(marks: DataFrame, classes: DataFrame, percent_scale: str = "decimal(5,2)") -> DataFrame:
    """Per student, one entry per class: standard, section, total marks, percent and the
    sorted distinct (subject, marks) progress report.

    Totals count every mark row (repeats included); possible marks are 100 per row;
    percent rounds half up. Unknown classes keep null standard and section.
    """
    per_class = marks.groupBy("student_id", "class_id").agg(
        F.sum("marks_obtained").cast("bigint").alias("total_marks_obtained"),
        (F.count(F.lit(1)) * 100).alias("__possible"),
        F.sort_array(F.collect_set(F.struct("subject", "marks_obtained"))).alias("progress_report"))
    pct = F.round(F.col("total_marks_obtained").cast("decimal(20,0)") * 100
                  / F.col("__possible").cast("decimal(20,0)"), 2).cast(percent_scale)
    with_class = lookup_join(per_class, classes.select("class_id", "standard", "section"), "class_id")
    return with_class.groupBy("student_id").agg(F.sort_array(F.collect_list(F.struct(
        "standard", "section", "total_marks_obtained", pct.alias("percent"), "progress_report"
    ))).alias("classes"))


def _children(spark: SparkSession, data_dir: str):
    phones = contact_details(_t(spark, data_dir, "student_phones"))
    addrs = addresses(_t(spark, data_dir, "student_addresses"))
    results = class_results(_t(spark, data_dir, "marks"), _t(spark, data_dir, "classes"))
    return phones, addrs, results


def flat_root_documents(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Student documents with camelCase attributes at the top level.

    The documents are appended as JSON lines keyed by ``_id`` and returned as built.
    """
    s = _t(spark, data_dir, "students")
    phones, addrs, results = _children(spark, data_dir)
    root = s.select(
        F.col("student_id").alias("_id"),
        F.struct(F.col("first_name").alias("firstName"), F.col("last_name").alias("lastName")).alias("name"),
        F.col("date_of_birth").alias("dateOfBirth"), "gender", F.col("hair_color").alias("hairColor"),
        F.col("eye_color").alias("eyeColor"), "height", "weight",
        F.array_sort(F.array_distinct("hobbies")).alias("hobbies"),
        F.col("library_card_number").alias("libraryCardNumber"), F.col("meal_plan").alias("mealPlan"),
        F.col("sports_team").alias("spartTeam"), F.col("club_membership").alias("clubMembership"),
        F.col("tuition_paid").alias("isTuitionPaid"), F.col("financial_aid").alias("isFinancialAided"),
        F.col("housing_status").alias("housingStatus"))
    docs = stored(root.join(phones.withColumnRenamed("student_id", "_id"), "_id", "left")
            .join(addrs.withColumnRenamed("student_id", "_id"), "_id", "left")
            .join(results.withColumnRenamed("student_id", "_id"), "_id", "left"), "flat-students")
    write_documents(docs, output_path or scratch_path(spark, "student-documents"), format_type="json")
    return docs


def nested_documents(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Student documents ``{_id, student{name, attributes, contact_detail, address, classes}}``.

    Same children as ``flat_root_documents``, nested under ``student``; appended as JSON
    lines keyed by ``_id`` and returned as built.
    """
    s = _t(spark, data_dir, "students")
    phones, addrs, results = _children(spark, data_dir)
    base = (s.join(phones, "student_id", "left").join(addrs, "student_id", "left")
            .join(results, "student_id", "left"))
    attrs = ["date_of_birth", "gender", "hair_color", "eye_color", "height", "weight", "hobbies",
             "library_card_number", "meal_plan", "sports_team", "club_membership", "tuition_paid",
             "financial_aid", "housing_status"]
    docs = stored(base.select(F.col("student_id").alias("_id"), F.struct(
        F.struct("first_name", "last_name").alias("name"),
        F.struct(*attrs).alias("attributes"), "contact_detail", "address", "classes").alias("student")), "nested-students")
    write_documents(docs, output_path or scratch_path(spark, "nested-student-documents"), format_type="json")
    return docs


def score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student and class: marks obtained, marks possible and percent."""
    return agg.score_totals(_t(spark, data_dir, "marks"), ["student_id", "class_id"], "marks_obtained")


SCORE_TOTALS_SQL = """
SELECT student_id, class_id, CAST(sum(marks_obtained) AS BIGINT) AS obtained,
       CAST(100 * count(*) AS BIGINT) AS possible,
       CAST(((sum(marks_obtained) * 20000 + 100 * count(*)) // (200 * count(*))) * 0.01 AS DECIMAL(5,2))
         AS percent
FROM marks GROUP BY student_id, class_id
"""


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percent for every student column (NaN counts on doubles only)."""
    return quality.missing_profile(_t(spark, data_dir, "students"))


def _missing_sql() -> str:
    cols = ["student_id", "first_name", "last_name", "date_of_birth", "gender", "hair_color", "eye_color",
            "height", "weight", "hobbies", "library_card_number", "meal_plan", "sports_team",
            "club_membership", "tuition_paid", "financial_aid", "housing_status"]
    parts = []
    for c in cols:
        cond = f"{c} IS NULL OR isnan({c})" if c in ("height", "weight") else f"{c} IS NULL"
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {cond}) AS missing_count, "
                     f"CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE {cond}) / count(*) "
                     f"END AS missing_pct FROM students")
    return " UNION ALL ".join(parts)


MISSING_PROFILE_SQL = _missing_sql()


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, duplicate rows, schema and null-holding columns of the marks table."""
    return quality.dataset_overview(_t(spark, data_dir, "marks"))


DATASET_OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM marks) AS rows, 4 AS columns,
       (SELECT count(*) FROM marks) - (SELECT count(*) FROM (SELECT DISTINCT * FROM marks)) AS duplicate_rows,
       [{'name': 'student_id', 'type': 'bigint'}, {'name': 'class_id', 'type': 'bigint'},
        {'name': 'subject', 'type': 'string'}, {'name': 'marks_obtained', 'type': 'int'}] AS schema,
       list_filter([
         CASE WHEN (SELECT count(*) FILTER (WHERE student_id IS NULL) FROM marks) > 0 THEN 'student_id' END,
         CASE WHEN (SELECT count(*) FILTER (WHERE class_id IS NULL) FROM marks) > 0 THEN 'class_id' END,
         CASE WHEN (SELECT count(*) FILTER (WHERE subject IS NULL) FROM marks) > 0 THEN 'subject' END,
         CASE WHEN (SELECT count(*) FILTER (WHERE marks_obtained IS NULL) FROM marks) > 0
              THEN 'marks_obtained' END], lambda x: x IS NOT NULL) AS missing_columns
"""
