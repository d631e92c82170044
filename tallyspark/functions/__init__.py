"""Column expressions shared by the operators.

Every helper here returns a ``pyspark.sql.Column`` built only from built-in
Spark SQL functions, so whole-stage code generation covers them and no Python
runs per row.
"""

from tallyspark.functions.text import (
    strip_ws,
    strip_quotes,
    norm_ref,
    norm_key,
    python_title,
    contains_any,
    clean_merchant,
    merchant_slug,
)
from tallyspark.functions.money import (
    MONEY,
    parse_statement_amount,
    parse_lenient_amount,
    parse_strict_decimal,
    div_round_half_up,
    round_cents,
    pct_round,
)
from tallyspark.functions.dates import (
    parse_statement_date,
    parse_feed_date,
)
from tallyspark.functions.notes import (
    decode_paid,
    decode_owed,
    decode_names,
    encode_notes,
)
from tallyspark.functions.flags import (
    REFUND_WORDS,
    refund_text,
    export_drop,
    analysis_drop,
    broad_drop,
    fingerprint,
)

__all__ = [
    "strip_ws", "strip_quotes", "norm_ref", "norm_key", "python_title", "contains_any",
    "clean_merchant", "merchant_slug", "MONEY", "parse_statement_amount",
    "parse_lenient_amount", "parse_strict_decimal", "div_round_half_up", "round_cents",
    "pct_round", "parse_statement_date", "parse_feed_date", "decode_paid", "decode_owed",
    "decode_names", "encode_notes", "REFUND_WORDS", "refund_text", "export_drop",
    "analysis_drop", "broad_drop", "fingerprint",
]
