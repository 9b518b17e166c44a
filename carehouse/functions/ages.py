"""The warehouse's two age definitions and the age bands used in reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_age(birth_date: Column | str, as_of: date) -> Column:
    """Return the age reached in the year of `as_of`, whether or not the birthday has passed."""
    return (as_of.year - F.year(birth_date)).cast("bigint")


def completed_years(birth_date: Column | str, as_of: Column | str) -> Column:
    """Return the age in completed years on `as_of`. A 29 February birthday falls on 1 March in non-leap years."""
    before_birthday = F.month(as_of) * 100 + F.day(as_of) < F.month(
        birth_date
    ) * 100 + F.day(birth_date)
    return (F.year(as_of) - F.year(birth_date) - before_birthday.cast("int")).cast(
        "bigint"
    )


def age_group(age: Column) -> Column:
    """Map an age to its reporting band. Null ages fall in the oldest band, so every member has a group."""
    return (
        F.when(age < 65, "<65")
        .when(age < 75, "65-74")
        .when(age < 85, "75-84")
        .otherwise("85+")
    )
