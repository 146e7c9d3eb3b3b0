"""DuckDB SQL for the parsing and rounding rules, written independently of the Spark versions."""

NOT_BLANK = r"regexp_matches(line_text, '[^\x00-\x20]')"
AT_RISK = "(groundwater_depletion > 3 AND agri_use > 50 AND rainfall < 1000)"


def trim_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing spaces and control characters."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def number(expr: str, allow_non_finite: bool = False) -> str:
    """Build SQL that parses a decimal floating-point literal as a double, or null if invalid."""
    pattern = (
        r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?" + "|NaN|Infinity" * allow_non_finite
    )
    return f"""CASE WHEN regexp_full_match({trim_sql(expr)}, '[+-]?({pattern})')
        THEN try_cast(rtrim({trim_sql(expr)}, 'dDfF') AS DOUBLE) END"""


def parse_integer_sql(expr: str) -> str:
    """Build SQL that parses optionally signed digits as an integer, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({trim_sql(expr)}, '[+-]?\d+')
        THEN try_cast({trim_sql(expr)} AS INTEGER) END"""


def date(expr: str) -> str:
    """Build SQL that parses a ``yyyy-MM-dd`` string as a date, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *\d\d\d\d-\d\d-\d\d *')
        THEN try_cast({expr} AS DATE) END"""


def split_quoted_fields_sql(separator: str) -> str:
    """Build SQL that splits ``line_text`` into a list of unquoted fields; empty fields are null."""
    field_pattern = f'("[^"]*"[^{separator}]*|"[^"]*|[^{separator}]*){separator}'
    return f"""list_transform(
        regexp_extract_all(line_text || '{separator}', '{field_pattern}', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%' THEN trim(field, '"') ELSE field END, ''))"""


def normalise_name_sql(expr: str) -> str:
    """Build SQL that normalises whitespace, case and Unicode form; blank names become null."""
    collapsed_expr = rf"regexp_replace({expr}, '[\t-\r\x85\pZ]+', ' ', 'g')"
    return f"nullif(nfc_normalize(lower(trim({collapsed_expr}, ' '))), '')"


def exact_sum_sql(amount: str, clause: str = "") -> str:
    """Build SQL that sums amounts in decimal arithmetic; ``clause`` is a FILTER or OVER clause."""
    return f"sum(({amount})::DECIMAL(30, 6)) {clause}"


def total(amount: str = "montant", clause: str = "") -> str:
    """Build SQL that rounds the exact sum of amounts to cents, with ties away from zero."""
    return f"round({exact_sum_sql(amount, clause)}, 2)::DOUBLE"


def round_half_up_sql(expr: str, decimals: int) -> str:
    """Build SQL that rounds a double's decimal representation, with ties away from zero."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), {decimals})::DOUBLE"
