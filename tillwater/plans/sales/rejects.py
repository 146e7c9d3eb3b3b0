"""Per-file audit and repair of the lines rejected by the strict job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.functions.numbers import is_finite, rounded_total
from tillwater.functions.parsing import parse_number
from tillwater.operators.projection import with_columns_no_pushdown
from tillwater.plans.sales.lines import (
    AMOUNT_FIELD,
    CATEGORY_FIELD,
    N_FIELDS,
    REJECTION_REASONS,
    count_strict_fields,
    rejection_reason,
    with_strict_parsed_columns,
)
from tillwater.sources.tables import read_table

FALLBACK_SEPARATORS = (";", ",")

# Suffixes that do not change an amount's magnitude or sign.
ALLOWED_AMOUNT_SUFFIXES = (
    "eur",
    "euro",
    "euros",
    "gbp",
    "net",
    "paid",
    "total",
    "ttc",
    "usd",
)

# Matches an optional currency symbol, a number with a decimal point or comma, and an optional
# suffix. Two decimal places are required, since a line may have been truncated mid-amount.
_FORMATTED_AMOUNT_PATTERN = rf"\A *+\p{{Sc}}?+(-?+\d++[.,]\d\d)(?i: (?:{'|'.join(ALLOWED_AMOUNT_SUFFIXES)}))? *+\z"


def audit_purchase_files(lines: DataFrame) -> DataFrame:
    """Return line counts (total, valid and per rejection reason) and valid sales by source file."""
    n_fields = F.when(F.isnull("montant"), count_strict_fields(F.col("line_text")))
    reason = F.when(F.isnull("montant"), rejection_reason(F.col("n_fields")))
    return (
        with_strict_parsed_columns(lines)
        .withColumn("n_fields", n_fields)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("n_lines"),
            F.count("montant").alias("n_kept"),
            *(
                F.count_if(reason == name).alias(f"n_{name}")
                for name in REJECTION_REASONS
            ),
            rounded_total("montant").alias("total_ventes"),
        )
    )


def repair_lines(lines: DataFrame) -> DataFrame:
    """Recover the category and amount of each rejected line that can be parsed unambiguously.

    ``repair`` names the first defect fixed: ``other_separator``, ``decimal_comma``,
    ``decorated_amount`` (a currency symbol or allowed suffix) or ``missing_field`` (the date or
    payment method). If a sixth field shows that the amount was not truncated, any finite number
    is accepted. Ambiguous lines stay in quarantine.
    """
    line = F.col("line_text")
    amount_text = F.col("amount_text")
    extracted_amount = F.col("price")
    has_tabs = line.contains("\t")
    fields = F.when(has_tabs, F.split(line, "\t"))
    for separator in FALLBACK_SEPARATORS:
        fallback_fields = F.split(line, separator)
        fields = fields.when(F.size(fallback_fields) == N_FIELDS, fallback_fields)

    rejected = (
        with_strict_parsed_columns(lines)
        .filter(F.isnull("montant"))
        .select("line_id", line)
    )
    candidates = with_columns_no_pushdown(
        rejected.withColumn("fields", fields),
        categorie=F.get("fields", CATEGORY_FIELD),
        amount_text=F.get("fields", AMOUNT_FIELD),
    )
    candidates = with_columns_no_pushdown(
        candidates,
        price=F.regexp_extract(amount_text, _FORMATTED_AMOUNT_PATTERN, 1),
        number=parse_number(amount_text),
    )
    repair_type = (
        F.when(~has_tabs, "other_separator")
        .when(extracted_amount.contains(","), "decimal_comma")
        .when(F.isnull("number"), "decorated_amount")
        .otherwise("missing_field")
    )
    # In a comma-delimited line, digits in the sixth field may be the decimal part of the fifth.
    is_complete = (F.size("fields") == N_FIELDS) & ~F.get("fields", N_FIELDS - 1).rlike(
        r"\A\d"
    )
    amount = F.when(
        extracted_amount != "", F.translate(extracted_amount, ",", ".").cast("double")
    )
    amount = amount.when(is_complete, F.col("number"))
    return candidates.filter(is_finite(amount)).select(
        "line_id", repair_type.alias("repair"), "categorie", amount.alias("montant")
    )


def purchase_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count valid and rejected lines per raw purchase file, to find the feed that needs fixing."""
    return audit_purchase_files(read_table(spark, tables_dir, "purchase_lines"))


def purchase_lines_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the sales that can be recovered from lines rejected by the strict job."""
    return repair_lines(read_table(spark, tables_dir, "purchase_lines"))
