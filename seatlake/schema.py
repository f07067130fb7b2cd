"""Schemas of the admission-plan fact and of the reference lists."""

from pyspark.sql import types as T

# The 18 text columns of a plan record, in file order, with their meaning.
FACT_FIELDS = [
    ("id", "record id"),
    ("sid", "student user id"),
    ("school", "department name"),
    ("city_code", "student province code"),
    ("city", "student (source) province"),
    ("subject", "exam track"),
    ("sub_type", "major category"),
    ("major_code", "major code"),
    ("stu_time", "years of study"),
    ("batch", "admission batch"),
    ("state", "plan status"),
    ("type", "training type"),
    ("year", "plan year"),
    ("level", "degree level"),
    ("profess", "major name"),
    ("plan", "planned seats, as text"),
    ("uniname", "university name"),
    ("unicode", "university code"),
]

TEXT_COLUMNS = [name for name, _ in FACT_FIELDS]

# Stored fact columns: the 18 text columns plus the collection time.
FACT_COLUMNS = TEXT_COLUMNS + ["fetched_at"]

RAW_FACT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True, {"comment": doc}) for name, doc in FACT_FIELDS]
)

FACT_SCHEMA = T.StructType(
    RAW_FACT_SCHEMA.fields
    + [T.StructField("fetched_at", T.TimestampNTZType(), True, {"comment": "collection time"})]
)

PLAN_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Lines of plan files as the offices deliver them.
PLAN_DELIVERIES_SCHEMA = T.StructType(
    PLAN_LINES_SCHEMA.fields[:2] + [T.StructField("issued_at", T.TimestampNTZType(), True), T.StructField("line", T.StringType(), True)]
)

# Fixed string columns of each reference list.
LOOKUP_COLUMNS = {
    "province_names": ["p_name"],
    "list_985": ["uni_name"],
    "list_211": ["uni_name"],
    "province_985": ["city", "uni_name"],
    "province_211": ["city", "uni_name"],
}


def lookup_schema(list_name: str) -> T.StructType:
    """String schema of one reference list."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in LOOKUP_COLUMNS[list_name]])
