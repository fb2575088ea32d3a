"""Ordered validation rules and the first-failure validator.

A rule is a named condition that holds when a record is *invalid*, plus its message.
``validate`` evaluates the rules in order as one ``CASE WHEN`` chain, so only the first
failing rule is reported and evaluation stops there, inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import stamp, trim_ws, utf16_length
from ledgerline.schemas import DEFAULT_DATE, FUTURE_TOLERANCE_MINUTES, MAX_ID_LENGTH


@dataclass(frozen=True)
class Rule:
    """A validation rule: ``condition`` is true when the record breaks the rule."""

    name: str
    message: str
    condition: Column


# Helper columns holding the trimmed IDs while rules are evaluated, so each ID is
# trimmed once per row however many rules look at it.
TRIMMED = {"transaction_id": "_transaction_id_trimmed", "member_id": "_member_id_trimmed"}


def with_trimmed(df: DataFrame) -> DataFrame:
    """Add the trimmed-ID helper columns used by the rules."""
    return df.withColumns({helper: trim_ws(col) for col, helper in TRIMMED.items()})


def default_rules(as_of: Column | str = "received_at") -> list[Rule]:
    """The seven default rules, in the order they are checked.

    ``as_of`` is the batch's clock for the future-date rule: a column name (normally the
    batch's ``received_at``) or a column such as ``stamp("2026-07-01 00:00:00")``.
    """
    clock = F.col(as_of) if isinstance(as_of, str) else as_of
    # Trimmed IDs are computed once per row by ``validate`` (see TRIMMED).
    tid, mid = F.col(TRIMMED["transaction_id"]), F.col(TRIMMED["member_id"])
    date, amount = F.col("transaction_date"), F.col("transaction_amount")
    return [
        Rule("V1", "TransactionID is required.", tid.isNull() | (tid == F.lit(""))),
        Rule("V2", "TransactionID exceeds 64 characters.", utf16_length(tid) > MAX_ID_LENGTH),
        Rule("V3", "MemberID is required.", mid.isNull() | (mid == F.lit(""))),
        Rule("V4", "MemberID exceeds 64 characters.", utf16_length(mid) > MAX_ID_LENGTH),
        Rule("V5", "TransactionDate is required.", date.isNull() | (date == stamp(DEFAULT_DATE))),
        Rule(
            "V6",
            "TransactionDate cannot be in the future.",
            date > clock + F.expr(f"INTERVAL {FUTURE_TOLERANCE_MINUTES} MINUTES"),
        ),
        # A missing amount counts as 0 and passes; the sign is checked before rounding.
        Rule("V7", "TransactionAmount cannot be negative.", F.coalesce(amount, F.lit(0)) < 0),
    ]


def validate(df: DataFrame, rules: Sequence[Rule] | None = None, keep_trimmed: bool = False) -> DataFrame:
    """Add ``rule`` and ``error``: the name and message of the first rule that fails,
    both null when the record passes every rule.

    The rule name is computed once per row; the message is looked up from it, so the
    rule conditions are not evaluated a second time for the message. With
    ``keep_trimmed`` the trimmed-ID helper columns stay for later use.
    """
    rules = list(rules) if rules is not None else default_rules()
    df = with_trimmed(df)
    if not rules:
        out = df.withColumn("rule", F.lit(None).cast("string")).withColumn("error", F.lit(None).cast("string"))
        return out if keep_trimmed else out.drop(*TRIMMED.values())
    rule_col = None
    for r in rules:
        hit = F.coalesce(r.condition, F.lit(False))
        rule_col = F.when(hit, F.lit(r.name)) if rule_col is None else rule_col.when(hit, F.lit(r.name))
    error_col = None
    for r in rules:
        match = F.col("rule") == F.lit(r.name)
        error_col = F.when(match, F.lit(r.message)) if error_col is None else error_col.when(match, F.lit(r.message))
    out = df.withColumn("rule", rule_col).withColumn("error", error_col)
    return out if keep_trimmed else out.drop(*TRIMMED.values())


def validate_records(records: DataFrame, batches: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Every inbound record with the first rule it fails, judged at its batch's clock."""
    clocks = batches.select("batch_id", "received_at")
    checked = validate(records.join(clocks, "batch_id", "left"), rules)
    return checked.select("batch_id", "seq", "transaction_id", "rule", "error")


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Partial success: ``(valid, invalid)`` rows of a validated DataFrame."""
    return checked.where(F.col("rule").isNull()), checked.where(F.col("rule").isNotNull())
