"""Text preprocessing operators for language model training. No other package imports this one.

Unless documented otherwise, an operator returns one row per input row, including duplicates, and
no rows for empty input. Null text is treated as an empty string, and text is never truncated.
The output contains the passthrough columns listed in ``keep``, followed by the operator's output
columns, which replace any passthrough columns of the same name. Other columns are not read.
"""
