"""Helpers for printing job metrics and DataFrame previews to stdout."""

from pyspark.sql import DataFrame


def print_metric(label: str, value: object) -> None:
    """Print a metric as ``label: value``."""
    print(f"{label}: {value}")


def show_preview(title: str, df: DataFrame, n_rows: int) -> None:
    """Print a title and the first ``n_rows`` rows without truncating values."""
    print(f"{title}:")
    df.show(n_rows, truncate=False)
