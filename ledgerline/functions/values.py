"""Value helpers: rounding to the stored types, clock stamps and the summary message."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import SUMMARY_MESSAGE_FORMAT

STORED_AMOUNT = T.DecimalType(18, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_seconds(c: Column | str) -> Column:
    """Round a ``timestamp_ntz`` to the nearest whole second; exactly half rounds up.

    Pure interval arithmetic on the NTZ value: ``date_trunc`` would pass through a
    zoned timestamp and can shift values in a daylight-saving gap.
    """
    shifted = _col(c) + F.expr("INTERVAL '0.5' SECOND")
    fraction = F.extract(F.lit("SECOND"), shifted) % F.lit(1)
    return shifted - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def round_amount(c: Column | str) -> Column:
    """Round to cents, halves away from zero, as ``decimal(18,2)``; null when it does not fit."""
    return _col(c).try_cast(STORED_AMOUNT)


def stamp(value: str | datetime) -> Column:
    """One UTC wall-clock stamp as a ``timestamp_ntz`` literal (a ``datetime`` literal
    would become a zoned timestamp)."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast(T.TimestampNTZType())


def utc_now() -> str:
    """The current UTC wall-clock time as ISO text, read once on the driver."""
    from datetime import timezone

    return datetime.now(timezone.utc).replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S.%f")


def new_batch_id() -> str:
    """A new batch ID (a random UUID), made once on the driver for a whole batch; a
    per-row ``uuid()`` expression would give every record its own."""
    import uuid

    return str(uuid.uuid4())


def tag_batch(records: DataFrame, batch_id: str | None = None, seq: str | None = None) -> tuple[DataFrame, str]:
    """Give records that arrived without one a single batch ID, and (from the column
    ``seq`` names, if given) their positions. Returns the tagged records and the ID."""
    bid = batch_id or new_batch_id()
    tagged = records.withColumn("batch_id", F.lit(bid))
    if seq is not None and seq != "seq":
        tagged = tagged.withColumn("seq", F.col(seq).cast("long"))
    return tagged, bid


def summary_message(
    batch_id: Column | str,
    inserted: Column | str,
    skipped: Column | str,
    intra: Column | str,
    invalid: Column | str,
) -> Column:
    """``Batch {id}: {i} inserted, {s} skipped (inter-batch duplicates), {d} intra-batch
    duplicates, {v} validation failures.``"""
    return F.format_string(
        SUMMARY_MESSAGE_FORMAT,
        _col(batch_id),
        _col(inserted),
        _col(skipped),
        _col(intra),
        _col(invalid),
    )
