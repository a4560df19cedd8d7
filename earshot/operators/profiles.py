"""Parse raw, string-typed profiles and deduplicate them to one row per user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trim

from earshot.functions.clock import epoch_seconds, utc_date
from earshot.functions.text import null_if_empty, parse_age, parse_gender, parse_signup
from earshot.operators.relational import join_lookup


def filter_identified_users(df: DataFrame) -> DataFrame:
    """Keep the rows with a non-null ``user_id``."""
    return df.filter(col("user_id").isNotNull())


def known_users(profiles: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values that have a profile."""
    return filter_identified_users(profiles).select("user_id").distinct()


def user_attributes(profiles: DataFrame, *columns: str) -> DataFrame:
    """Return each user's minimum non-null value of the given columns, without parsing them."""
    return (
        filter_identified_users(profiles)
        .groupBy("user_id")
        .agg(*[F.min(c).alias(c) for c in columns])
    )


def user_countries(profiles: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``country`` for the users who have a country."""
    return user_attributes(profiles.filter(col("country").isNotNull()), "country")


def parse_profiles(profiles: DataFrame) -> DataFrame:
    """Return one typed row per user, resolving conflicts by taking the minimum of each column."""
    return (
        filter_identified_users(profiles)
        .groupBy("user_id")
        .agg(
            F.min(parse_gender(trim("gender"))).alias("gender"),
            F.min(parse_age(trim("age"))).alias("age"),
            F.min(null_if_empty(trim("country"))).alias("country"),
            F.min(parse_signup(trim("signup"))).alias("signup_date"),
            count("*").alias("profile_rows"),
        )
    )


def with_local_date(
    plays: DataFrame, profiles: DataFrame, countries: DataFrame
) -> DataFrame:
    """Keep known users' plays and add ``date``, the local date based on their country's UTC offset.

    Users whose country is missing or not listed in ``countries`` default to UTC.
    """
    offsets = (
        user_attributes(profiles, "country")
        .transform(join_lookup, countries, ["country"], "left")
        .select(
            "user_id",
            coalesce("utc_offset_min", lit(0)).cast("long").alias("offset_min"),
        )
    )
    local_second = epoch_seconds(plays) + col("offset_min") * 60
    plays_with_offset = join_lookup(plays, offsets, ["user_id"])
    return plays_with_offset.withColumn("date", utc_date(local_second)).drop(
        "offset_min"
    )
