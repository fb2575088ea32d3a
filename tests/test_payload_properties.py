"""Random request bodies decoded by Spark and by the json-based model agree."""

import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from test_payloads import model

from ledgerline.schemas import PAYLOAD_SCHEMA
from ledgerline.sources.json_batches import decode_payloads, read_json_batches


def _json_default(v):
    return float(v) if isinstance(v, Decimal) else str(v)


NAMES = ["transactionID", "TransactionID", "TRANSACTIONID", "memberID", "memberid", "transactionDate",
         "TransactionDate", "transactionAmount", "TRANSACTIONAMOUNT", "note", "channel"]
DATES = ["2026-01-15T10:00:00", "2026-01-15T10:00:00.5Z", "2026-01-15T10:00:00+02:00", "2026-01-15T10:00:00.123456-05:30",
         "2026-02-30T10:00:00", "15/01/2026 10:00", "2026-01-15", ""]
VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-10**6, max_value=10**6),
    st.sampled_from(["A", " a ", "", "1.5", "-0.001", "abc", "12", "ß"] + DATES),
    st.decimals(min_value=Decimal("-1e6"), max_value=Decimal("1e6"), places=3, allow_nan=False, allow_infinity=False),
    st.lists(st.integers(), max_size=2),
)
ELEMENT = st.dictionaries(st.sampled_from(NAMES), VALUES, max_size=5)
BODY = st.one_of(
    st.lists(ELEMENT, min_size=0, max_size=4).map(lambda els: json.dumps(els, default=_json_default)),
    st.sampled_from(["null", "{}", "[null]", "[1]", "[", "", '[{"transactionID": "A"}]']),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(BODY, min_size=1, max_size=8))
def test_random_bodies(spark, bodies):
    # Made-up request bodies: random field spellings, value kinds, dates and numbers.
    rows = [(f"p{i}", b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    reasons = {r.batch_id: r.reason for r in decode_payloads(df).collect()}
    want_recs = []
    for bid, body in rows:
        reason, recs = model(body)
        assert reasons[bid] == reason, (body, reasons[bid], reason)
        for i, (tid, mid, d, a) in enumerate(recs):
            want_recs.append((bid, i, tid, mid, d, a.normalize()))
    got = [
        (r.batch_id, r.seq, r.transaction_id, r.member_id, r.transaction_date, r.transaction_amount.normalize())
        for r in read_json_batches(df).collect()
    ]
    assert sorted(got, key=repr) == sorted(want_recs, key=repr)
