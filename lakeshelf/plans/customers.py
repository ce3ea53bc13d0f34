"""Batch jobs over the customer export: profile JSON and e-mail classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf import functions as fx
from lakeshelf.schemas import PROFILE_SAMPLE
from lakeshelf.session import read_input


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "customer_feed")


def profile_fields(df: DataFrame, **paths: str) -> DataFrame:
    """``customer_id`` and the values at JSON ``paths`` of the profile, each profile being checked once."""
    checked = df.select("customer_id", fx.complete_json("profile").alias("profile"))
    return checked.select("customer_id", *(F.get_json_object("profile", path).alias(name) for name, path in paths.items()))


def profile_names(df: DataFrame, with_country: bool = False) -> DataFrame:
    """``customer_id`` with ``f_name``, ``l_name`` (and ``country``) from the profile JSON.

    Applied to the customer side before any join, so each profile is parsed
    once per customer instead of once per order.
    """
    country = {"country": "$.address.country"} if with_country else {}
    return profile_fields(df, f_name="$.first_name", l_name="$.last_name", **country)


def customer_profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """First name, last name, city and country from each profile, by key path."""
    return profile_fields(customers(spark, data_dir), first_name="$.first_name", last_name="$.last_name",
                          city="$.address.city", country="$.address.country")


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of customers per profile country (NULL when the profile has none or is unreadable).

    The country dimension behind per-country reports such as the declared
    pipeline's gold table; one aggregation over the customer export.
    """
    return (customers(spark, data_dir)
            .groupBy(fx.json_field("profile", "address", "country").alias("country"))
            .agg(F.count(F.lit(1)).alias("customers")))


def customer_profile_parse(spark: SparkSession, data_dir: str, sample: str = PROFILE_SAMPLE) -> DataFrame:
    """Each profile parsed into the struct type inferred from one sample profile."""
    return customers(spark, data_dir).select("customer_id", fx.parse_json_text("profile", sample).alias("profile_struct"))


def email_sites(df: DataFrame) -> DataFrame:
    """Web address and site type of each customer's e-mail, through the SQL functions."""
    fx.register_email_functions(df.sparkSession)
    return df.selectExpr("customer_id", "email", "get_url(email) AS domain", "site_type(email) AS site_type")


def email_domain_summary_rows(df: DataFrame) -> DataFrame:
    fx.register_email_functions(df.sparkSession)
    return (df.selectExpr("site_type(email) AS site_type")
            .groupBy("site_type").agg(F.count(F.lit(1)).alias("customers")))


def email_domain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of customers per e-mail site type."""
    return email_domain_summary_rows(customers(spark, data_dir))


# Expected results as SQL (DuckDB dialect, input tables as views by name).

def _json_text(path: str) -> str:
    return f"CASE WHEN json_valid(profile) THEN json_extract_string(profile, '{path}') END"


COUNTRY_TEXT = _json_text("$.address.country")

CUSTOMER_PROFILE_FIELDS_SQL = f"""
SELECT customer_id, {_json_text('$.first_name')} AS first_name, {_json_text('$.last_name')} AS last_name,
       {_json_text('$.address.city')} AS city, {_json_text('$.address.country')} AS country
FROM customer_feed
"""

SITE_TYPE = """CASE WHEN email LIKE '%.com' THEN 'commercial business'
            WHEN email LIKE '%.org' THEN 'ngo'
            WHEN email LIKE '%.edu' THEN 'educational institution'
            ELSE 'unknown extention for domain:' || string_split(email, '@')[2] END"""

CUSTOMER_EMAIL_SITES_SQL = f"""
SELECT customer_id, email, 'https://www.' || string_split(email, '@')[2] AS domain, {SITE_TYPE} AS site_type
FROM customer_feed
"""

EMAIL_DOMAIN_SUMMARY_SQL = f"""
SELECT {SITE_TYPE} AS site_type, CAST(count(*) AS BIGINT) AS customers FROM customer_feed GROUP BY 1
"""

CUSTOMERS_BY_COUNTRY_SQL = f"""
SELECT {_json_text('$.address.country')} AS country, CAST(count(*) AS BIGINT) AS customers
FROM customer_feed GROUP BY 1
"""
