"""Column layout and business constants of the vehicle damage data.

Raw damage reports arrive as CSV shards with 28 text columns.  Landing adds
two metadata columns (the shard a row came from and when it landed).  The
cleansed dataset keeps the 28 columns, types ``build_year`` and appends
``numNulls``.  The report and the mart hold one row per
(build_year, country, make, model).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 CSV columns of a damage shard, in file order.
CSV_COLUMNS: tuple[str, ...] = (
    "damage_id",
    "vehicle_id",
    "country",
    "make",
    "model",
    "build_year",
    "amount_damage",
    "reported_at",
    "fuel_type",
    "body_type",
    "transmission",
    "color",
    "doors",
    "seats",
    "engine_cc",
    "power_kw",
    "mileage_km",
    "first_registration",
    "last_inspection",
    "damage_type",
    "damage_area",
    "severity",
    "repair_shop",
    "channel",
    "currency",
    "lease_months",
    "inspector_code",
    "damage_notes",
)

# Columns that landing appends to every raw row.
LANDING_COLUMNS: tuple[str, ...] = ("shard_id", "landed_at")

RAW_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CSV_COLUMNS])

# Labels the cleansing job normalises.
LABEL_COLUMNS: tuple[str, ...] = ("make", "model")

# Columns that must be non-empty for a row to be kept.
REQUIRED_COLUMNS: tuple[str, ...] = ("make", "model", "build_year")

NULL_COUNT_COLUMN = "numNulls"

# Cleansing keeps rows with at most this many null values.
NULL_THRESHOLD = 20

# Cleansing keeps build years from this one on; there is no upper bound.
MIN_BUILD_YEAR = 1990

# The published ranking covers this build year and this many rows per country.
REPORT_YEAR = 2016
TOP_N = 10

# Number of report rows shown by the preview.
PREVIEW_ROWS = 20

REPORT_KEYS: tuple[str, ...] = ("build_year", "country", "make", "model")
AVG_COLUMN = "avg_amount_damage"
REPORT_COLUMNS: tuple[str, ...] = (*REPORT_KEYS, AVG_COLUMN)
RANK_COLUMN = "damage_rank_in_year_country"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("build_year", T.IntegerType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("make", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField(AVG_COLUMN, T.DoubleType(), True),
    ]
)

# Mart table and view names, and the mart's label length limits in characters.
MART_TABLE = "make_model_damage"
MART_VIEW = "make_model_damage_top10_2016"
MART_LABEL_LIMITS: dict[str, int] = {"country": 300, "make": 300, "model": 3000}


def cleansed_schema() -> T.StructType:
    """Schema of the cleansed dataset: the CSV columns, build_year typed, plus numNulls."""
    fields = [
        T.StructField(c, T.IntegerType() if c == "build_year" else T.StringType(), True)
        for c in CSV_COLUMNS
    ]
    fields.append(T.StructField(NULL_COUNT_COLUMN, T.IntegerType(), True))
    return T.StructType(fields)
