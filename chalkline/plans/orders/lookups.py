"""Subject, course and package lookup tables, and foreign key resolution for orders.

Joins to a stored lookup use no hint: Spark broadcasts it while its files are small, and falls back
to a shuffle join with skew handling if it exceeds the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, get, posexplode

from chalkline.operators.joins import broadcast_if_small
from chalkline.operators.ranking import first_per_key


def distinct_subjects(names: DataFrame) -> DataFrame:
    """Return the distinct subjects on the orders, including orders with no course."""
    return names.select(explode("subjects").alias("subject_name")).distinct()


def distinct_courses(names: DataFrame) -> DataFrame:
    """Return the distinct (course name, subject name) pairs; each pair identifies a course."""
    courses = names.filter(col("course_name").isNotNull())
    return courses.select(
        "course_name", explode("subjects").alias("subject_name")
    ).distinct()


def distinct_packages(names: DataFrame) -> DataFrame:
    """Return the distinct non-null package names on the orders."""
    return names.select("package_name").dropna().distinct()


def package_courses(orders: DataFrame) -> DataFrame:
    """Build the bridge table linking each package to the courses ordered with it."""
    return orders.select("package_id", "course_id").dropna().distinct()


def with_course_names(
    df: DataFrame, courses: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Add the course's name and subject, dropping rows with no matching course or subject."""
    return df.join(courses, "course_id").join(subjects, "subject_id")


def with_first_subject(staged: DataFrame) -> DataFrame:
    """Add `subject_name`: the first listed subject, under which a new order is booked."""
    return staged.withColumn("subject_name", get("subjects", 0))


def with_package_id(staged: DataFrame, packages: DataFrame) -> DataFrame:
    """Add `package_id` by exact match on the package name, or null if there is no match."""
    return staged.join(packages, "package_name", "left")


def with_first_course_id(
    staged: DataFrame, courses: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Add `course_id` using the first listed subject. The lookups must already hold every name."""
    return (
        with_first_subject(staged)
        .join(subjects, "subject_name", "left")
        .join(courses, ["course_name", "subject_id"], "left")
    )


def with_known_course_id(
    staged: DataFrame, courses: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Add `course_id` and `subject_name` for the first listed subject that offers the course.

    The match is resolved once per distinct course name and subject list, so the orders themselves
    are never exploded or regrouped.
    """
    keys = ["course_name", "subjects"]
    matches = (
        staged.select(*keys)
        .distinct()
        .select(*keys, posexplode("subjects").alias("place", "subject_name"))
        .join(subjects, "subject_name")
        .join(courses, ["course_name", "subject_id"])
    )
    first_match = first_per_key(matches, keys, ["place"]).select(
        *keys, "course_id", "subject_name"
    )
    return staged.join(broadcast_if_small(first_match), keys, "left")
