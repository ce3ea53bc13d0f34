"""Web address and site type of an e-mail address.

Both are also registered as SQL functions, which Catalyst inlines into the
calling query, so SQL users get the same codegen'd expressions.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Output text of the site classification, as the downstream reports expect it
# (including the spelling and the missing space after the colon).
SITE_COMMERCIAL = "commercial business"
SITE_NGO = "ngo"
SITE_EDUCATION = "educational institution"
SITE_UNKNOWN_PREFIX = "unknown extention for domain:"
URL_PREFIX = "https://www."

GET_URL_SQL = (
    "get_url(email STRING) RETURNS STRING "
    f"RETURN concat('{URL_PREFIX}', get(split(email, '@'), 1))"
)

SITE_TYPE_SQL = (
    "site_type(email STRING) RETURNS STRING "
    "RETURN CASE "
    f"WHEN email LIKE '%.com' THEN '{SITE_COMMERCIAL}' "
    f"WHEN email LIKE '%.org' THEN '{SITE_NGO}' "
    f"WHEN email LIKE '%.edu' THEN '{SITE_EDUCATION}' "
    f"ELSE concat('{SITE_UNKNOWN_PREFIX}', get(split(email, '@'), 1)) END"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_domain(email) -> Column:
    """Text between the first and second '@'; NULL without an '@' (never an error)."""
    return F.get(F.split(_col(email), "@"), 1)


def get_url(email) -> Column:
    return F.concat(F.lit(URL_PREFIX), email_domain(email))


def site_type(email) -> Column:
    e = _col(email)
    return (F.when(e.endswith(".com"), SITE_COMMERCIAL)
            .when(e.endswith(".org"), SITE_NGO)
            .when(e.endswith(".edu"), SITE_EDUCATION)
            .otherwise(F.concat(F.lit(SITE_UNKNOWN_PREFIX), email_domain(e))))


def register_email_functions(spark: SparkSession) -> None:
    """Register ``get_url`` and ``site_type`` as session SQL functions."""
    for function in (GET_URL_SQL, SITE_TYPE_SQL):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function}")


def store_email_functions(spark: SparkSession, database: str) -> None:
    """Store ``get_url`` and ``site_type`` in ``database``, for all sessions; existing ones stay."""
    for function in (GET_URL_SQL, SITE_TYPE_SQL):
        spark.sql(f"CREATE FUNCTION IF NOT EXISTS {database}.{function}")
