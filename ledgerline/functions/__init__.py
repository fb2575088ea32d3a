"""Column expressions used by the jobs: trimming, blank checks, lengths, key folding,
rounding, stamps and summary messages. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from ledgerline.functions.text import (
    WHITESPACE,
    fold_key,
    is_blank,
    member_key,
    rtrim_spaces,
    staged_key,
    transaction_key,
    trim_ws,
    utf16_length,
)
from ledgerline.functions.values import (
    new_batch_id,
    round_amount,
    round_seconds,
    stamp,
    summary_message,
    tag_batch,
)

__all__ = [
    "WHITESPACE",
    "fold_key",
    "is_blank",
    "member_key",
    "rtrim_spaces",
    "staged_key",
    "transaction_key",
    "trim_ws",
    "utf16_length",
    "new_batch_id",
    "round_amount",
    "round_seconds",
    "stamp",
    "summary_message",
    "tag_batch",
]
