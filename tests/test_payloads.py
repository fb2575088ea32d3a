"""JSON request bodies: refusal reasons and decoded records, against Python's json."""

import json
import re
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from local_tables import rows

from ledgerline.schemas import PAYLOAD_SCHEMA
from ledgerline.sources.json_batches import (
    decode_payloads,
    payload_field_census,
    read_body,
    read_json_batches,
    reject_bad_payloads,
)

KNOWN = {"transactionid", "memberid", "transactiondate", "transactionamount"}
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|z|[+-]\d{2}:?\d{2})?$")
DEC = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
MAX_DEC = Decimal(10) ** 20


def parse_iso(text):
    m = ISO.match(text)
    if not m:
        return None
    day, hm, ss, frac, off = m.groups()
    micros = ((frac or ".")[1:7] + "000000")[:6]
    try:
        local = datetime.strptime(f"{day} {hm}{ss or ':00'}.{micros}", "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return None
    if off and off.upper() != "Z":
        digits = off.replace(":", "")
        minutes = int(digits[1:3]) * 60 + int(digits[3:5])
        local -= timedelta(minutes=minutes if digits[0] == "+" else -minutes)
    return local


def amount(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
    elif isinstance(v, str) and DEC.match(v):
        d = Decimal(v)
    else:
        return None
    return d if abs(d) < MAX_DEC else None


class Obj(list):
    """A JSON object kept as its (name, value) pairs, so repeated names stay visible."""


def model(body):
    """(reason, records) for one body, by the documented rules."""
    if body is None or body.strip() == "":
        return "not_json", []
    try:
        v = json.loads(body, parse_float=Decimal, object_pairs_hook=Obj)
    except ValueError:
        return "not_json", []
    if not isinstance(v, list) or isinstance(v, Obj):
        return "not_array", []
    if not v:
        return "empty", []
    if any(not isinstance(e, Obj) for e in v):
        return "bad_element", []
    recs = []
    for e in v:
        fields = {}
        for k, x in e:
            lk = k.lower()
            if lk in KNOWN:
                if lk in fields:
                    return "bad_field", []
                fields[lk] = x
        for lk, x in fields.items():
            if x is None:
                return "bad_field", []
            if lk in ("transactionid", "memberid") and not isinstance(x, str):
                return "bad_field", []
            if lk == "transactiondate" and (not isinstance(x, str) or parse_iso(x) is None):
                return "bad_field", []
            if lk == "transactionamount" and amount(x) is None:
                return "bad_field", []
        recs.append(
            (
                fields.get("transactionid", ""),
                fields.get("memberid", ""),
                parse_iso(fields["transactiondate"]) if "transactiondate" in fields else datetime(1, 1, 1),
                amount(fields["transactionamount"]) if "transactionamount" in fields else Decimal(0),
            )
        )
    return None, recs


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decoding_matches_json_model(spark, request, which):
    folder = request.getfixturevalue(which)
    payloads = spark.read.schema(PAYLOAD_SCHEMA).parquet(f"{folder}/payloads.parquet")
    want_reasons, want_recs = {}, []
    for p in rows(folder, "payloads"):
        reason, recs = model(p["body"])
        if reason:
            want_reasons[p["batch_id"]] = reason
        for i, r in enumerate(recs):
            want_recs.append((p["batch_id"], i, r[0], r[1], r[2], r[3].normalize()))
    got_reasons = {r.batch_id: r.reason for r in reject_bad_payloads(payloads).collect()}
    assert got_reasons == want_reasons
    got_recs = [
        (r.batch_id, r.seq, r.transaction_id, r.member_id, r.transaction_date, r.transaction_amount.normalize())
        for r in read_json_batches(payloads).collect()
    ]
    assert sorted(got_recs, key=repr) == sorted(want_recs, key=repr)


# Made-up request bodies covering each refusal reason and the accepted oddities.
BODIES = {
    "empty-array": ("[]", "empty"),
    "json-null": ("null", "not_array"),
    "blank": ("", "not_json"),
    "cut-off": ('[{"transactionID": "A"', "not_json"),
    "object": ('{"transactionID": "A"}', "not_array"),
    "null-element": ('[{"transactionID": "A"}, null]', "bad_element"),
    "number-element": ("[1]", "bad_element"),
    "null-field": ('[{"transactionID": null}]', "bad_field"),
    "numeric-id": ('[{"transactionID": 7}]', "bad_field"),
    "bad-date": ('[{"transactionDate": "15/01/2026 10:00"}]', "bad_field"),
    "bad-amount": ('[{"transactionAmount": "abc"}]', "bad_field"),
    "twice-other-case": ('[{"transactionID": "A", "TransactionId": "B"}]', "bad_field"),
    "empty-object": ("[{}]", None),
    "odd-names": (
        '[{"TRANSACTIONID": "A", "memberid": "M", "TransactionDate": "2026-01-15T10:00:00Z", '
        '"transactionamount": "1.5", "note": {"x": [1, 2]}}]',
        None,
    ),
    "unknown-field-twice": ('[{"note": 1, "note": 2, "more": {"x": 1, "x": 2}}]', None),
    "exponents": ('[{"transactionAmount": 1.5e3}, {"transactionAmount": 1E2}]', None),
    "text-after": ('[{"transactionID": "A"}] xyz', "not_json"),
    "two-arrays": ('[{"transactionID": "A"}][]', "not_json"),
    "comma-at-end": ('[{"transactionID": "A"},]', "not_json"),
    "null-after-bad-field": ('[{"transactionID": "A", "transactionID": "B"}, null]', "bad_element"),
    "half-a-pair": ('[{"transactionID": "\\ud800"}]', None),
    "too-large-amount": ('[{"transactionAmount": 1e30}]', "bad_field"),
    "exact-amount": ('[{"transactionID": "A", "transactionAmount": 1234567890123456.78}]', None),
    "offset": ('[{"transactionID": "A", "transactionDate": "2026-01-15T10:00:00.1234567+02:00"}]', None),
}


def test_hand_made_bodies(spark):
    df = spark.createDataFrame([(k, v[0]) for k, v in BODIES.items()], PAYLOAD_SCHEMA)
    reasons = {r.batch_id: r.reason for r in decode_payloads(df).collect()}
    assert reasons == {k: v[1] for k, v in BODIES.items()}
    recs = {r.batch_id: r for r in read_json_batches(df).collect()}
    assert set(recs) == {k for k, v in BODIES.items() if v[1] is None}
    amounts = read_json_batches(df.where("batch_id = 'exponents'")).orderBy("seq").collect()
    assert [r.transaction_amount for r in amounts] == [1500, 100]
    e = recs["empty-object"]
    assert (e.transaction_id, e.member_id, e.transaction_date, e.transaction_amount) == (
        "",
        "",
        datetime(1, 1, 1),
        Decimal(0),
    )
    o = recs["odd-names"]
    assert (o.transaction_id, o.member_id, o.transaction_date, o.transaction_amount) == (
        "A",
        "M",
        datetime(2026, 1, 15, 10),
        Decimal("1.5"),
    )
    assert recs["exact-amount"].transaction_amount == Decimal("1234567890123456.78")
    assert recs["offset"].transaction_date == datetime(2026, 1, 15, 8, 0, 0, 123456)


def test_very_large_body_is_read():
    # A made-up body of 200 MB: one record with a long unknown field.
    elements, reason = read_body('[{"transactionID": "A", "note": "' + "x" * 200_000_000 + '"}]')
    assert reason is None and elements == [{"names": ["transactionID", "note"], "transaction_id": "A"}]


def test_field_census_counts_spellings(spark):
    df = spark.createDataFrame(
        [("p1", '[{"transactionID": "A", "Note": 1}, {"TRANSACTIONID": "B"}]'), ("p2", '[{"transactionID": "C"}]')],
        PAYLOAD_SCHEMA,
    )
    got = {r.field_name: (r.elements, r.payloads, r.known, r.canonical) for r in payload_field_census(df).collect()}
    assert got == {
        "transactionID": (2, 2, True, True),
        "TRANSACTIONID": (1, 1, True, False),
        "Note": (1, 1, False, False),
    }
