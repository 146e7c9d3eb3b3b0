"""Explicit schemas for the raw files and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The fields of a tab-separated purchase line, in file order.
PURCHASE_FILE_SCHEMA = StructType(
    [
        StructField("date_achat", DateType()),
        StructField("heure", StringType()),
        StructField("ville", StringType()),
        StructField("categorie", StringType()),
        StructField("montant", DoubleType()),
        StructField("paiement", StringType()),
    ]
)

PURCHASES_SCHEMA = StructType(
    [
        StructField("purchase_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *PURCHASE_FILE_SCHEMA,
    ]
)

# An archive of raw files, one row per line.
ARCHIVED_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

# Maps each water-use CSV header, in file order, to its short column name.
WATER_HEADERS = {
    "Country": "country",
    "Year": "report_year",
    "Total Water Consumption (Billion Cubic Meters)": "total_consumption",
    "Per Capita Water Use (Liters per Day)": "per_capita",
    "Agricultural Water Use (%)": "agri_use",
    "Industrial Water Use (%)": "industrial_use",
    "Household Water Use (%)": "household_use",
    "Rainfall Impact (Annual Precipitation in mm)": "rainfall",
    "Groundwater Depletion Rate (%)": "groundwater_depletion",
}
WATER_KEY = ["country", "report_year"]
WATER_MEASURES = [name for name in WATER_HEADERS.values() if name not in WATER_KEY]

# Expected year range of the panel.
FIRST_YEAR, LAST_YEAR = 2000, 2024

WATER_PANEL_SCHEMA = StructType(
    [
        StructField("country", StringType()),
        StructField("report_year", IntegerType()),
        *(StructField(measure, DoubleType()) for measure in WATER_MEASURES),
    ]
)

WATER_FILE_SCHEMA = StructType(
    [
        StructField(header, WATER_PANEL_SCHEMA[name].dataType)
        for header, name in WATER_HEADERS.items()
    ]
)

WATER_REVISIONS_SCHEMA = StructType(
    [
        StructField("revision_id", LongType()),
        StructField("issued_at", TimestampNTZType()),
        *WATER_PANEL_SCHEMA,
    ]
)

TABLE_SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "purchase_lines": ARCHIVED_LINES_SCHEMA,
    "water_panel": WATER_PANEL_SCHEMA,
    "water_lines": ARCHIVED_LINES_SCHEMA,
    "water_revisions": WATER_REVISIONS_SCHEMA,
}
