"""Declared schemas of the customer change feed and its layers."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

# Business columns of a customer, in table order.
CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "city", "state"]

# The change envelope: business columns plus the operation and its commit sequence.
EVENT_COLUMNS = CUSTOMER_COLUMNS + ["operation", "sequence_num"]

EVENT_SCHEMA = StructType(
    [StructField(name, StringType(), True) for name in CUSTOMER_COLUMNS + ["operation"]]
    + [StructField("sequence_num", LongType(), True)]
)

CORRUPT_COLUMN = "_corrupt_record"

EVENT_SCHEMA_WITH_CORRUPT = StructType(
    list(EVENT_SCHEMA.fields) + [StructField(CORRUPT_COLUMN, StringType(), True)]
)

# Validity columns of a type-2 dimension: the version holds on [__START_AT, __END_AT).
START_COLUMN = "__START_AT"
END_COLUMN = "__END_AT"

# Contact points: key (customer_id, channel), sequenced by changed_at.
CONTACT_COLUMNS = ["customer_id", "channel", "address", "verified", "opt_in", "tags"]
