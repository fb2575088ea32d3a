"""A brute-force, row-by-row model of ingestion used to check the Spark plans.

It walks batches in arrival order and records in position order, keeping a set of
stored keys, exactly as a single-threaded ingestion service would. It is slow and
only meant for the small tables the tests use.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

WS = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_IOTA = {c: c + 8 for c in list(range(0x1F80, 0x1F88)) + list(range(0x1F90, 0x1F98)) + list(range(0x1FA0, 0x1FA8))}
_IOTA.update({0x1FB3: 0x1FBC, 0x1FC3: 0x1FCC, 0x1FF3: 0x1FFC})
DEFAULT_DATE = datetime(1, 1, 1)
MESSAGES = {
    "V1": "TransactionID is required.",
    "V2": "TransactionID exceeds 64 characters.",
    "V3": "MemberID is required.",
    "V4": "MemberID exceeds 64 characters.",
    "V5": "TransactionDate is required.",
    "V6": "TransactionDate cannot be in the future.",
    "V7": "TransactionAmount cannot be negative.",
}


def trim(s):
    return None if s is None else s.strip(WS)


def u16(s):
    return len(s.encode("utf-16-le")) // 2


def fold(s):
    if s is None:
        return None
    out = []
    for ch in s:
        if ord(ch) in _IOTA:
            out.append(chr(_IOTA[ord(ch)]))
            continue
        up = ch.upper()
        out.append(up if len(up) == 1 else ch)
    return "".join(out)


def key(s):
    return fold(trim(s))


def blank(s):
    return s is None or trim(s) == ""


def first_rule(r, as_of):
    tid, mid, d, a = r["transaction_id"], r["member_id"], r["transaction_date"], r["transaction_amount"]
    if blank(tid):
        return "V1"
    if u16(trim(tid)) > 64:
        return "V2"
    if blank(mid):
        return "V3"
    if u16(trim(mid)) > 64:
        return "V4"
    if d is None or d == DEFAULT_DATE:
        return "V5"
    if as_of is not None and d > as_of + timedelta(minutes=5):
        return "V6"
    if (a if a is not None else Decimal(0)) < 0:
        return "V7"
    return None


def round_cents(a):
    q = (a if a is not None else Decimal(0)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return None if abs(q) >= Decimal(10) ** 16 else q


def round_second(d):
    micro = d.microsecond
    base = d.replace(microsecond=0)
    return base + timedelta(seconds=1) if micro >= 500000 else base


def ingest(records, batches, ledger_ids, as_of=None):
    """Return a list of (batch_id, seq, outcome, row) in processing order.

    ``records``: dicts with the record columns; ``batches``: dict batch_id ->
    received_at; ``ledger_ids``: stored transaction IDs. ``as_of`` overrides the clock.
    """
    stored = {key(t) for t in ledger_ids if t is not None}
    by_batch = {}
    for r in records:
        by_batch.setdefault(r["batch_id"], []).append(r)
    order = sorted(by_batch, key=lambda b: (batches.get(b) is not None, batches.get(b) or datetime.min, b))
    out = []
    for b in order:
        clock = as_of if as_of is not None else batches.get(b)
        seen = set()
        inserted = set()
        for r in sorted(by_batch[b], key=lambda r: r["seq"]):
            rule = first_rule(r, clock)
            if rule:
                out.append((b, r["seq"], "VALIDATION_FAIL", r))
                continue
            k = key(r["transaction_id"])
            if k in seen:
                out.append((b, r["seq"], "DUPLICATE_INTRA", r))
                continue
            seen.add(k)
            if round_cents(r["transaction_amount"]) is None:
                out.append((b, r["seq"], "INSERT_FAIL", r))
            elif k in stored:
                out.append((b, r["seq"], "DUPLICATE_INTER", r))
            else:
                inserted.add(k)
                out.append((b, r["seq"], "INSERTED", r))
        stored |= inserted
    return out


def summaries(outcomes):
    res = {}
    names = {
        "INSERTED": "inserted",
        "DUPLICATE_INTER": "skipped",
        "VALIDATION_FAIL": "validation_failures",
        "DUPLICATE_INTRA": "intra_batch_duplicates",
        "INSERT_FAIL": "insert_failures",
    }
    for b, _, o, _ in outcomes:
        s = res.setdefault(b, dict(total_received=0, **{v: 0 for v in names.values()}))
        s["total_received"] += 1
        s[names[o]] += 1
    return res


def staged_fits(r):
    tid, mid, d, a = r["transaction_id"], r["member_id"], r["transaction_date"], r["transaction_amount"]
    if tid is None or mid is None or d is None or a is None:
        return False
    return u16(tid) <= 64 and u16(mid) <= 64 and round_cents(a) is not None


def staged_key(tid):
    return fold(tid.rstrip(" "))


def ingest_channels(batches, typed, staged, ledger_ids, staged_matches_ledger_trimmed=False):
    """Per-batch counts for typed (and decoded JSON) records and staged rows, in one
    arrival order. ``batches``: batch_id -> received_at; ``typed``/``staged``: dicts."""
    k1 = {key(t) for t in ledger_ids if t is not None}
    if staged_matches_ledger_trimmed:
        k2 = set(k1)
    else:
        k2 = {staged_key(t) for t in ledger_ids if t is not None}
    by_typed, by_staged = {}, {}
    for r in typed:
        by_typed.setdefault(r["batch_id"], []).append(r)
    for r in staged:
        by_staged.setdefault(r["batch_id"], []).append(r)
    ids = set(by_typed) | set(by_staged)
    order = sorted(ids, key=lambda b: (batches.get(b) is not None, batches.get(b) or datetime.min, b))
    res = {}
    for b in order:
        c = dict(total_received=0, inserted=0, skipped=0, validation_failures=0, intra_batch_duplicates=0, insert_failures=0)
        res[b] = c
        if b in by_typed:
            seen, new = set(), []
            for r in sorted(by_typed[b], key=lambda r: r["seq"]):
                c["total_received"] += 1
                if first_rule(r, batches.get(b)):
                    c["validation_failures"] += 1
                    continue
                k = key(r["transaction_id"])
                if k in seen:
                    c["intra_batch_duplicates"] += 1
                    continue
                seen.add(k)
                if round_cents(r["transaction_amount"]) is None:
                    c["insert_failures"] += 1
                elif k in k1:
                    c["skipped"] += 1
                else:
                    c["inserted"] += 1
                    new.append(k)
            for k in new:
                k1.add(k)
                k2.add(k)
        else:
            seen, new = set(), []
            for r in by_staged[b]:
                c["total_received"] += 1
                if not staged_fits(r):
                    c["insert_failures"] += 1
                    continue
                k = staged_key(r["transaction_id"])
                if k in seen:
                    c["intra_batch_duplicates"] += 1
                    continue
                seen.add(k)
                if k in k2:
                    c["skipped"] += 1
                else:
                    c["inserted"] += 1
                    new.append((k, key(r["transaction_id"])))
            for sk, tk in new:
                k2.add(sk)
                k1.add(tk)
    return res
