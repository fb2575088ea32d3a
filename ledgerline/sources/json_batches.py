"""Decode raw JSON request bodies into ordered typed records, refusing bad bodies whole.

A body must be a JSON array of objects. Field names match ``transactionID``,
``memberID``, ``transactionDate`` and ``transactionAmount`` in any case; other fields are
ignored. Missing fields take defaults: empty IDs (which then fail validation), the date
``0001-01-01 00:00:00`` and the amount 0. Amounts are decoded from the JSON text as
decimals, never through binary floating point, and may also come as quoted numbers.
Dates are ISO date-time texts; one with an offset is converted to UTC wall time.

Bodies are read element by element with Python's ``json``, one body per row, in parallel
across tasks (one body is never split). Spark's own JSON functions don't fit here: they
refuse large bodies and repeated unknown names, and accept text after the array.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import DEFAULT_DATE

# The record fields, by lower-cased JSON name, with their column names.
FIELDS = {
    "transactionid": "transaction_id",
    "memberid": "member_id",
    "transactiondate": "transaction_date",
    "transactionamount": "transaction_amount",
}
CANONICAL_NAMES = ["transactionID", "memberID", "transactionDate", "transactionAmount"]

# Refusal reasons, checked in this order.
NOT_JSON, NOT_ARRAY, EMPTY, BAD_ELEMENT, BAD_FIELD = "not_json", "not_array", "empty", "bad_element", "bad_field"

# ISO date-time: date, 'T', hours and minutes, optional seconds and fraction, optional
# offset ('Z' or +hh:mm). Groups: 1 date, 2 hh:mm, 3 :ss, 4 .fraction, 5 offset.
ISO_DATE_TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[Tt]([0-9]{2}:[0-9]{2})(:[0-9]{2})?(\.[0-9]+)?"
    r"(Z|z|[+-][0-9]{2}:?[0-9]{2})?$"
)
DECIMAL_TEXT = re.compile(r"-?[0-9]+(\.[0-9]+)?")

# What is read from a body: of each element its distinct field names and the texts of its
# known fields (null where missing).
_DECODED = pa.schema(
    [
        ("batch_id", pa.string()),
        ("body", pa.string()),
        ("elements", pa.list_(pa.struct([("names", pa.list_(pa.string())), *((c, pa.string()) for c in FIELDS.values())]))),
        ("reason", pa.string()),
    ]
)
_DECODED_DDL = (
    "batch_id string, body string, elements array<struct<names: array<string>, "
    + ", ".join(f"{c}: string" for c in FIELDS.values())
    + ">>, reason string"
)


class _Number(str):
    """A JSON number as written, so that no digit is lost."""


class _Object(list):
    """A JSON object as its (name, value) pairs, so that repeated names stay visible."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_JSON = json.JSONDecoder(object_pairs_hook=_Object, parse_int=_Number, parse_float=_Number, parse_constant=_no_constant)
_SPACE = re.compile(r"[ \t\n\r]*")


def _plain(text: str) -> str:
    """``text`` with ``?`` for halves of surrogate pairs, which UTF-8 cannot hold."""
    return text.encode("utf-8", "replace").decode()


def _known_fields(element: _Object) -> dict | None:
    """The element's names and known fields as text; null if one is repeated or of a wrong type."""
    out: dict = {"names": list(dict.fromkeys(_plain(name) for name, _ in element))}
    for name, value in element:
        column = FIELDS.get(name.lower())
        if column is None:
            continue
        number = isinstance(value, _Number)
        if column in out or not isinstance(value, str) or number and column != "transaction_amount":
            return None
        if column == "transaction_amount" and not number and not DECIMAL_TEXT.fullmatch(value):
            return None
        out[column] = _plain(value)
    return out


def read_body(body: str | None) -> tuple[list[dict] | None, str | None]:
    """The elements of a request body, or the first reason that applies to refuse it. Dates
    and the size of amounts are left to check. Values nested too deeply for the decoder
    count as not JSON."""
    body = body or ""
    at = _SPACE.match(body).end()
    elements, worst = [], None
    try:
        if body[at : at + 1] != "[":
            _, at = _JSON.raw_decode(body, at)
            return None, NOT_ARRAY if _SPACE.match(body, at).end() == len(body) else NOT_JSON
        at = _SPACE.match(body, at + 1).end()
        if body[at : at + 1] == "]":
            worst = EMPTY
        else:
            while True:
                element, at = _JSON.raw_decode(body, at)
                if not isinstance(element, _Object):
                    worst = BAD_ELEMENT
                elif worst is None:
                    fields = _known_fields(element)
                    if fields is None:
                        worst = BAD_FIELD
                    else:
                        elements.append(fields)
                at = _SPACE.match(body, at).end()
                if body[at : at + 1] != ",":
                    break
                at = _SPACE.match(body, at + 1).end()
        if body[at : at + 1] != "]" or _SPACE.match(body, at + 1).end() != len(body):
            return None, NOT_JSON
    except (ValueError, RecursionError):
        return None, NOT_JSON
    return (None, worst) if worst else (elements, None)


def _read_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_id, body in zip(batch["batch_id"], batch["body"]):
            text = body.as_py()
            elements, reason = read_body(text)
            row = {"batch_id": batch_id.as_py(), "body": text, "elements": elements, "reason": reason}
            yield pa.RecordBatch.from_pylist([row], schema=_DECODED)


def _iso_to_utc(text: Column) -> Column:
    """Parse an ISO date-time text to UTC ``timestamp_ntz``; null if it does not parse.
    Fractions are kept to the microsecond."""
    day = F.regexp_extract(text, ISO_DATE_TIME, 1)
    hm = F.regexp_extract(text, ISO_DATE_TIME, 2)
    ss = F.regexp_extract(text, ISO_DATE_TIME, 3)
    frac = F.regexp_extract(text, ISO_DATE_TIME, 4)
    off = F.regexp_extract(text, ISO_DATE_TIME, 5)
    micros = F.substring(F.concat(F.substring(frac, 2, 6), F.lit("000000")), 1, 6)
    local = F.concat(
        day, F.lit(" "), hm, F.when(ss == "", F.lit(":00")).otherwise(ss), F.lit("."), micros
    ).try_cast("timestamp_ntz")
    digits = F.regexp_replace(off, "[^0-9]", "")
    minutes = F.when(
        (off == "") | (F.upper(off) == "Z"), F.lit(0)
    ).otherwise(
        F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(digits, 1, 2).cast("int") * 60 + F.substring(digits, 3, 2).cast("int"))
    )
    parsed = local - F.make_dt_interval(F.lit(0), F.lit(0), minutes, F.lit(0))
    return F.when(text.rlike(ISO_DATE_TIME), parsed)


def _amount(text: Column) -> Column:
    """A decimal number's text, with or without an exponent, as decimal(38,18)."""
    return text.try_cast("decimal(38,18)")


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Each payload with ``elements`` (the fields of its objects, in order) and ``reason``:
    null when the body is accepted, else the first refusal reason that applies."""
    read = payloads.select("batch_id", "body").mapInArrow(_read_bodies, _DECODED_DDL)
    unfit = F.exists(
        "elements",
        lambda e: (e["transaction_date"].isNotNull() & _iso_to_utc(e["transaction_date"]).isNull())
        | (e["transaction_amount"].isNotNull() & _amount(e["transaction_amount"]).isNull()),
    )
    return read.withColumn("reason", F.coalesce("reason", F.when(unfit, F.lit(BAD_FIELD))))


def reject_bad_payloads(payloads: DataFrame) -> DataFrame:
    """The refused payloads with their reason."""
    return decode_payloads(payloads).where(F.col("reason").isNotNull()).select("batch_id", "reason")


def read_json_batches(payloads: DataFrame, decoded: DataFrame | None = None) -> DataFrame:
    """Typed records of every accepted payload: one per array element, with the
    element's position as ``seq``."""
    decoded = decoded if decoded is not None else decode_payloads(payloads)
    elems = decoded.where(F.col("reason").isNull()).select(
        "batch_id", F.posexplode("elements").alias("seq", "m")
    )

    return elems.select(
        "batch_id",
        F.col("seq").cast("long").alias("seq"),
        F.coalesce("m.transaction_id", F.lit("")).alias("transaction_id"),
        F.coalesce("m.member_id", F.lit("")).alias("member_id"),
        F.coalesce(_iso_to_utc(F.col("m.transaction_date")), F.lit(DEFAULT_DATE).cast("timestamp_ntz")).alias(
            "transaction_date"
        ),
        F.coalesce(_amount(F.col("m.transaction_amount")), F.lit(0).cast("decimal(38,18)")).alias("transaction_amount"),
    )


def payload_field_census(payloads: DataFrame) -> DataFrame:
    """Field names as senders spell them in accepted bodies: elements holding each name
    and distinct payloads, and whether it is a known field (any case) or spelled
    exactly as documented."""
    decoded = decode_payloads(payloads).where(F.col("reason").isNull())
    names = decoded.select("batch_id", F.explode("elements").alias("m")).select(
        "batch_id", F.explode("m.names").alias("field_name")
    )
    return (
        names.groupBy("field_name")
        .agg(F.count(F.lit(1)).alias("elements"), F.count_distinct("batch_id").alias("payloads"))
        .withColumns(
            {
                "known": F.lower("field_name").isin(*FIELDS),
                "canonical": F.col("field_name").isin(*CANONICAL_NAMES),
            }
        )
    )


def payload_rejection_summary(payloads: DataFrame, batches: DataFrame) -> DataFrame:
    """Refused bodies per submitting client and reason, with the client's total."""
    clients = batches.select("batch_id", "client")
    per_client = (
        payloads.select("batch_id")
        .join(clients, "batch_id", "left")
        .groupBy("client")
        .agg(F.count(F.lit(1)).alias("received"))
    )
    refused = (
        reject_bad_payloads(payloads)
        .join(clients, "batch_id", "left")
        .groupBy("client", "reason")
        .agg(F.count(F.lit(1)).alias("refused"))
    )
    joined = refused.join(per_client.withColumnRenamed("client", "c"), refused["client"].eqNullSafe(F.col("c")))
    return joined.select(
        "client",
        "reason",
        "refused",
        "received",
        (F.col("refused") / F.col("received")).cast("double").alias("refused_share"),
    )
