"""Schemas of the bookstore data model.

Only this module and the job modules in ``plans`` know the bookstore's column
names; the operators take columns and keys as arguments.
"""

from pyspark.sql import types as T

ORDER_LINE = T.StructType([
    T.StructField("book_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("subtotal", T.LongType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_timestamp", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("books", T.ArrayType(ORDER_LINE)),
])

# The four columns the declared pipeline reads from the order files.
ORDERS_RAW_DDL = "order_id STRING, order_timestamp BIGINT, customer_id STRING, quantity BIGINT"
ORDERS_RAW_COLUMNS = ["order_id", "order_timestamp", "customer_id", "quantity"]

BOOKS = T.StructType([
    T.StructField("book_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

STAFF = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("salary", T.DoubleType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("profile", T.StringType()),
    T.StructField("updated", T.StringType()),
])

# A customer profile as the export writes it; used to infer the profile
# struct type from one sample document.
PROFILE_SAMPLE = (
    '{"first_name":"x","last_name":"y","gender":"z",'
    '"address":{"street":"s","city":"c","country":"k"}}'
)

# The book ids that get their own column in the customer transactions table.
PIVOT_BOOK_IDS = ["B01", "B02", "B03", "B04", "B05", "B06",
                  "B07", "B08", "B09", "B10", "B11", "B12"]
