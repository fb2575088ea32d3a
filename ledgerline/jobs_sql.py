"""Reference SQL (DuckDB dialect) for the jobs in ``ledgerline.jobs`` whose result SQL can
state exactly. Each statement reads the tables as views under their names; the tests
run both and compare. The texts are built once, at import, from a few shared pieces:
Unicode trimming, key folding and UTF-16 lengths written in DuckDB's functions.
"""

from __future__ import annotations

from ledgerline.functions.text import WHITESPACE

_WS = WHITESPACE.replace("'", "''")
# DuckDB's upper maps 'ß' to 'ẞ', while the simple mapping keeps 'ß'; a private-use
# placeholder carries it through.
_PLACEHOLDER = chr(0xE000)


def sql_trim(x: str) -> str:
    return f"trim({x}, '{_WS}')"


def sql_fold(x: str) -> str:
    return f"replace(upper(replace({x}, 'ß', '{_PLACEHOLDER}')), '{_PLACEHOLDER}', 'ß')"


def sql_key(x: str) -> str:
    return sql_fold(sql_trim(x))


def sql_u16(x: str) -> str:
    return f"(length({x}) + length(regexp_replace({x}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


def sql_blank(x: str) -> str:
    return f"({x} IS NULL OR {sql_trim(x)} = '')"


RULE_MESSAGES = {
    "V1": "TransactionID is required.",
    "V2": "TransactionID exceeds 64 characters.",
    "V3": "MemberID is required.",
    "V4": "MemberID exceeds 64 characters.",
    "V5": "TransactionDate is required.",
    "V6": "TransactionDate cannot be in the future.",
    "V7": "TransactionAmount cannot be negative.",
}

_RULE_CASE = f"""CASE
    WHEN {sql_blank('transaction_id')} THEN 'V1'
    WHEN {sql_u16(sql_trim('transaction_id'))} > 64 THEN 'V2'
    WHEN {sql_blank('member_id')} THEN 'V3'
    WHEN {sql_u16(sql_trim('member_id'))} > 64 THEN 'V4'
    WHEN transaction_date IS NULL OR transaction_date = TIMESTAMP '0001-01-01 00:00:00' THEN 'V5'
    WHEN transaction_date > received_at + INTERVAL 5 MINUTE THEN 'V6'
    WHEN coalesce(transaction_amount, 0) < 0 THEN 'V7' END"""

_ERROR_CASE = "CASE rule " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in RULE_MESSAGES.items()) + " END"

# Validated records: clock, rule, error, key, and position among the batch's valid
# records with the same key.
CHECKED_CTE = f"""
checked_base AS (
  SELECT r.batch_id, r.seq, r.transaction_id, r.member_id, r.transaction_date, r.transaction_amount, b.received_at
  FROM batch_records r LEFT JOIN batches b USING (batch_id)),
checked_rule AS (SELECT *, {_RULE_CASE} AS rule FROM checked_base),
checked AS (
  SELECT *, {_ERROR_CASE} AS error,
         CASE WHEN rule IS NULL THEN {sql_key('transaction_id')} END AS tkey
  FROM checked_rule),
ranked AS (
  SELECT *, CASE WHEN rule IS NULL THEN row_number() OVER (PARTITION BY batch_id, tkey ORDER BY seq, transaction_id NULLS FIRST,
             member_id NULLS FIRST, transaction_date NULLS FIRST, transaction_amount NULLS FIRST) END AS rn
  FROM checked)"""

# Outcomes over all batches in arrival order against the ledger.
OUTCOMES_CTE = f"""{CHECKED_CTE},
shaped AS (
  SELECT *, round(coalesce(transaction_amount, 0), 2) AS ramt,
         (rule IS NULL AND rn = 1) AS is_first
  FROM ranked),
fitted AS (SELECT *, abs(ramt) < CAST('10000000000000000' AS DECIMAL(38,2)) AS fits FROM shaped),
live_owner AS (
  SELECT tkey, first(batch_id ORDER BY received_at, batch_id) AS o_batch,
         first({sql_trim('transaction_id')} ORDER BY received_at, batch_id) AS o_tid
  FROM fitted WHERE is_first AND fits GROUP BY tkey),
ledger_owner AS (
  SELECT {sql_key('transaction_id')} AS tkey,
         first(batch_id ORDER BY inserted_at, batch_id NULLS FIRST, transaction_id) AS l_batch,
         first(transaction_id ORDER BY inserted_at, batch_id NULLS FIRST, transaction_id) AS l_tid
  FROM ledger GROUP BY 1),
outcomes AS (
  SELECT f.*,
    CASE WHEN f.rule IS NOT NULL THEN 'VALIDATION_FAIL'
         WHEN f.rn > 1 THEN 'DUPLICATE_INTRA'
         WHEN NOT f.fits THEN 'INSERT_FAIL'
         WHEN l.tkey IS NOT NULL OR o.o_batch <> f.batch_id THEN 'DUPLICATE_INTER'
         ELSE 'INSERTED' END AS outcome,
    CASE WHEN f.rule IS NOT NULL THEN f.error
         WHEN f.rn > 1 THEN 'Duplicate TransactionID within this batch payload; first occurrence kept.'
         WHEN NOT f.fits THEN 'Record does not fit the target column types.'
         WHEN l.tkey IS NOT NULL OR o.o_batch <> f.batch_id
           THEN 'TransactionID already exists in dbo.Transactions; insert skipped.' END AS detail,
    CASE WHEN l.tkey IS NOT NULL THEN 'ledger' ELSE 'live' END AS origin,
    CASE WHEN l.tkey IS NOT NULL THEN l.l_batch ELSE o.o_batch END AS origin_batch_id,
    CASE WHEN l.tkey IS NOT NULL THEN l.l_tid ELSE o.o_tid END AS origin_transaction_id
  FROM fitted f
  LEFT JOIN live_owner o ON f.is_first AND f.tkey = o.tkey
  LEFT JOIN ledger_owner l ON f.is_first AND f.tkey = l.tkey),
inserted AS (
  SELECT batch_id, {sql_trim('transaction_id')} AS transaction_id, {sql_trim('member_id')} AS member_id,
         date_trunc('second', transaction_date + INTERVAL 500 MILLISECOND) AS transaction_date,
         CAST(ramt AS DECIMAL(18,2)) AS transaction_amount, received_at AS inserted_at
  FROM outcomes WHERE outcome = 'INSERTED')"""

_SUMMARY_COUNTS = """count(*) AS total_received,
    count(*) FILTER (WHERE outcome = 'INSERTED') AS inserted,
    count(*) FILTER (WHERE outcome = 'DUPLICATE_INTER') AS skipped,
    count(*) FILTER (WHERE outcome = 'VALIDATION_FAIL') AS validation_failures,
    count(*) FILTER (WHERE outcome = 'DUPLICATE_INTRA') AS intra_batch_duplicates,
    count(*) FILTER (WHERE outcome = 'INSERT_FAIL') AS insert_failures"""

_SUMMARY_MESSAGE = (
    "'Batch ' || batch_id || ': ' || inserted || ' inserted, ' || skipped || "
    "' skipped (inter-batch duplicates), ' || intra_batch_duplicates || ' intra-batch duplicates, ' || "
    "validation_failures || ' validation failures.'"
)

INGEST_BATCHES_SQL = f"""WITH {OUTCOMES_CTE},
counts AS (SELECT batch_id, {_SUMMARY_COUNTS} FROM outcomes GROUP BY batch_id)
SELECT batch_id, total_received, inserted, skipped, validation_failures, intra_batch_duplicates,
       insert_failures, {_SUMMARY_MESSAGE} AS message
FROM counts"""

CLASSIFY_RECORDS_SQL = f"""WITH {OUTCOMES_CTE}
SELECT batch_id, seq, transaction_id, outcome, detail FROM outcomes"""

VALIDATE_RECORDS_SQL = f"""WITH {CHECKED_CTE}
SELECT batch_id, seq, transaction_id, rule, error FROM checked"""

DEDUPE_FIRST_WINS_SQL = f"""WITH {CHECKED_CTE}
SELECT batch_id, seq, tkey AS transaction_key, rn = 1 AS kept FROM ranked WHERE rule IS NULL"""

NEW_ROWS_SQL = f"""WITH {CHECKED_CTE}
SELECT batch_id, seq, {sql_trim('transaction_id')} AS transaction_id FROM ranked
WHERE rule IS NULL AND rn = 1
  AND tkey NOT IN (SELECT {sql_key('transaction_id')} FROM ledger WHERE transaction_id IS NOT NULL)"""

INGEST_LOG_ROWS_SQL = f"""WITH {OUTCOMES_CTE}
SELECT seq AS log_id, batch_id,
       CASE WHEN outcome IN ('VALIDATION_FAIL', 'DUPLICATE_INTRA') THEN transaction_id
            ELSE {sql_trim('transaction_id')} END AS transaction_id,
       outcome AS log_type, detail, received_at AS logged_at
FROM outcomes WHERE outcome <> 'INSERTED'"""

DUPLICATE_ORIGIN_SQL = f"""WITH {OUTCOMES_CTE}
SELECT batch_id, seq, origin, origin_batch_id, origin_transaction_id
FROM outcomes WHERE outcome = 'DUPLICATE_INTER'"""

CLIENT_FAILURE_RATES_SQL = f"""WITH {OUTCOMES_CTE},
counts AS (SELECT batch_id, {_SUMMARY_COUNTS} FROM outcomes GROUP BY batch_id),
per_client AS (
  SELECT b.client, count(*) AS batches, sum(total_received) AS received, sum(inserted) AS inserted,
         sum(skipped) AS skipped,
         sum(validation_failures + intra_batch_duplicates + insert_failures) AS rejected
  FROM counts c LEFT JOIN batches b USING (batch_id) GROUP BY b.client)
SELECT client, batches, received, inserted, skipped, rejected,
       CASE WHEN received > 0 THEN rejected / received ELSE 0.0 END AS reject_rate
FROM per_client"""

_MEMBER_TOTALS_BODY = f"""SELECT {sql_key('member_id')} AS member_key, min(member_id) AS member_id,
       count(*) AS transaction_count, CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS total_amount
FROM {{source}} GROUP BY 1"""

MEMBER_TOTALS_SQL = _MEMBER_TOTALS_BODY.format(source="ledger") + " ORDER BY transaction_count DESC, member_key"

MEMBER_TOTALS_AFTER_INGEST_SQL = f"""WITH {OUTCOMES_CTE},
everything AS (
  SELECT member_id, transaction_amount FROM ledger
  UNION ALL SELECT member_id, transaction_amount FROM inserted)
""" + _MEMBER_TOTALS_BODY.format(source="everything")

INGEST_STREAM_SQL = f"""WITH {OUTCOMES_CTE}
SELECT batch_id, transaction_id, member_id, transaction_date, transaction_amount FROM inserted"""

STREAM_MEMBER_TOTALS_SQL = f"""WITH {OUTCOMES_CTE}
SELECT {sql_key('member_id')} AS member_key, min(member_id) AS member_id, count(*) AS new_count,
       CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS new_amount
FROM inserted GROUP BY 1"""

INGEST_BATCH_SQL = INGEST_BATCHES_SQL.replace(
    "FROM batch_records r LEFT JOIN batches b USING (batch_id))",
    "FROM batch_records r LEFT JOIN batches b USING (batch_id)\n"
    "  WHERE r.batch_id = (SELECT batch_id FROM batch_records GROUP BY batch_id\n"
    "                      ORDER BY count(*) DESC, batch_id LIMIT 1))",
)

RULE_FAILURE_COUNTS_SQL = f"""WITH {CHECKED_CTE},
received AS (SELECT batch_id, count(*) AS received FROM checked GROUP BY batch_id)
SELECT c.batch_id, c.rule, min(c.error) AS error, count(*) AS failures, r.received,
       count(*) / r.received AS share
FROM checked c JOIN received r USING (batch_id)
WHERE c.rule IS NOT NULL GROUP BY c.batch_id, c.rule, r.received"""

RECORD_LATENESS_SQL = f"""WITH {CHECKED_CTE},
late AS (
  SELECT batch_id, received_at - transaction_date AS late FROM checked WHERE rule IS NULL)
SELECT CASE WHEN late < INTERVAL 0 DAY THEN 'ahead'
            WHEN late < INTERVAL 1 DAY THEN '0-1d'
            WHEN late < INTERVAL 7 DAY THEN '1-7d'
            WHEN late < INTERVAL 30 DAY THEN '7-30d'
            WHEN late < INTERVAL 365 DAY THEN '30-365d'
            ELSE '365d+' END AS bucket,
       count(*) AS records, count(DISTINCT batch_id) AS batches
FROM late GROUP BY 1"""

SCAN_LEDGER_SQL = """SELECT transaction_id, member_id, transaction_date, transaction_amount, inserted_at, batch_id
FROM ledger"""

LIST_TRANSACTIONS_SQL = SCAN_LEDGER_SQL + "\nORDER BY inserted_at DESC, transaction_id, transaction_amount"

RECENT_TRANSACTIONS_SQL = LIST_TRANSACTIONS_SQL + "\nLIMIT 50"

RECENT_LOG_SQL = """SELECT log_id, batch_id, transaction_id, log_type, detail, logged_at FROM audit_log
ORDER BY logged_at DESC, batch_id, log_id DESC LIMIT 100"""

BATCH_LOG_SQL = """SELECT log_id, batch_id, transaction_id, log_type, detail, logged_at FROM audit_log
WHERE batch_id = (SELECT batch_id FROM audit_log GROUP BY batch_id ORDER BY count(*) DESC, batch_id LIMIT 1)
ORDER BY logged_at, log_id"""

LOG_SUMMARY_SQL = """SELECT batch_id, log_type, count(*) AS occurrences, min(logged_at) AS first_occurrence
FROM audit_log GROUP BY batch_id, log_type
ORDER BY first_occurrence DESC, batch_id, log_type"""

TOP_MEMBERS_BY_AMOUNT_SQL = f"""WITH totals AS ({_MEMBER_TOTALS_BODY.format(source="ledger")})
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, member_key) AS INTEGER) AS rank,
       member_key, member_id, transaction_count, total_amount
FROM totals ORDER BY total_amount DESC, member_key LIMIT 100"""

MEMBER_LOOKUP_SQL = f"""SELECT transaction_id, member_id, transaction_date, transaction_amount FROM ledger
WHERE {sql_key('member_id')} = (
  SELECT {sql_key('member_id')} FROM ledger GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""

MEMBER_SPELLING_VARIANTS_SQL = f"""SELECT {sql_key('member_id')} AS member_key,
       list_sort(list(DISTINCT member_id)) AS spellings, count(*) AS rows
FROM ledger GROUP BY 1 HAVING count(DISTINCT member_id) >= 2"""

DAILY_INGEST_TOTALS_SQL = f"""SELECT CAST(inserted_at AS DATE) AS day, count(*) AS rows,
       count(DISTINCT {sql_key('transaction_id')}) AS distinct_transactions,
       count(DISTINCT {sql_key('member_id')}) AS distinct_members,
       CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS total_amount
FROM ledger GROUP BY 1"""

MONTHLY_TOTALS_SQL = f"""SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS transactions,
       count(DISTINCT {sql_key('member_id')}) AS members,
       CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS total_amount
FROM ledger GROUP BY 1"""

MEMBER_RECENT_ACTIVITY_SQL = f"""SELECT {sql_key('member_id')} AS member_key, min(member_id) AS member_id,
       count(*) AS recent_count, CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS recent_amount,
       max(transaction_date) AS last_transaction
FROM ledger
WHERE transaction_date > (SELECT max(transaction_date) FROM ledger) - INTERVAL 30 DAY
GROUP BY 1"""

IGNORED_CORRECTIONS_SQL = f"""WITH {OUTCOMES_CTE},
stored AS (
  SELECT {sql_key('transaction_id')} AS tkey,
         first(member_id ORDER BY inserted_at, transaction_amount, transaction_date, member_id) AS stored_member_id,
         first(transaction_date ORDER BY inserted_at, transaction_amount, transaction_date, member_id) AS stored_date,
         first(transaction_amount ORDER BY inserted_at, transaction_amount, transaction_date, member_id) AS stored_amount
  FROM ledger GROUP BY 1
  UNION ALL
  SELECT {sql_key('transaction_id')}, member_id, transaction_date, transaction_amount FROM inserted)
SELECT o.batch_id, o.seq, o.transaction_id, o.outcome, o.member_id AS sent_member_id, s.stored_member_id,
       o.transaction_date AS sent_date, s.stored_date, o.transaction_amount AS sent_amount, s.stored_amount
FROM outcomes o JOIN stored s ON o.tkey = s.tkey
WHERE o.outcome IN ('DUPLICATE_INTRA', 'DUPLICATE_INTER')
  AND ({sql_key('o.member_id')} IS DISTINCT FROM {sql_key('s.stored_member_id')}
       OR date_trunc('second', o.transaction_date + INTERVAL 500 MILLISECOND) IS DISTINCT FROM s.stored_date
       OR o.ramt IS DISTINCT FROM s.stored_amount)"""

# One row per stored transaction key: the first one in the ledger, or the inserted one.
FIRST_STORED_CTE = f"""first_stored AS (
  SELECT {sql_key('transaction_id')} AS transaction_key, unnest(first(
           {{'member_id': member_id, 'transaction_date': transaction_date, 'transaction_amount': transaction_amount,
            'batch_id': batch_id, 'valid_from': inserted_at}}
           ORDER BY inserted_at, transaction_amount, transaction_date, member_id, batch_id NULLS FIRST))
  FROM (SELECT transaction_id, member_id, transaction_date, transaction_amount, batch_id, inserted_at FROM ledger
        UNION ALL SELECT transaction_id, member_id, transaction_date, transaction_amount, batch_id, inserted_at FROM inserted)
  GROUP BY 1)"""

SUSPECTED_DOUBLE_PAYMENTS_SQL = f"""WITH {OUTCOMES_CTE},
{FIRST_STORED_CTE},
paid AS (SELECT *, {sql_key('member_id')} AS member_key FROM first_stored WHERE transaction_amount <> 0),
ordered AS (
  SELECT transaction_key, member_key, transaction_amount, transaction_date,
         lag(transaction_key) OVER w AS earlier_transaction_key, lag(transaction_date) OVER w AS earlier_date
  FROM paid WINDOW w AS (PARTITION BY member_key, transaction_amount ORDER BY transaction_date, transaction_key))
SELECT * FROM ordered WHERE earlier_date + INTERVAL 24 HOUR >= transaction_date"""

REPROCESS_REJECTED_SQL = f"""WITH {OUTCOMES_CTE},
refused AS (
  SELECT batch_id, seq, transaction_id, member_id, transaction_date, transaction_amount, ramt, fits, error AS first_error,
         received_at AS first_received_at, (SELECT max(received_at) FROM batches) AS received_at
  FROM outcomes WHERE outcome = 'VALIDATION_FAIL'),
again AS (SELECT *, {_RULE_CASE} AS rule, {sql_key('transaction_id')} AS again_key FROM refused),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY again_key, rule IS NULL ORDER BY first_received_at, batch_id, seq) AS rn FROM again),
taken AS (SELECT {sql_key('transaction_id')} AS k FROM ledger UNION SELECT {sql_key('transaction_id')} FROM inserted)
SELECT batch_id, seq, transaction_id, first_error,
       CASE WHEN rule IS NOT NULL THEN 'VALIDATION_FAIL' WHEN rn > 1 THEN 'DUPLICATE_INTRA' WHEN NOT fits THEN 'INSERT_FAIL'
            WHEN again_key IN (SELECT k FROM taken) THEN 'DUPLICATE_INTER' ELSE 'INSERTED' END AS outcome
FROM placed"""

APPLY_CORRECTIONS_SQL = f"""WITH {OUTCOMES_CTE},
{FIRST_STORED_CTE},
sent AS (
  SELECT *, 0 AS later FROM first_stored
  UNION ALL
  SELECT tkey, {sql_trim('member_id')}, date_trunc('second', transaction_date + INTERVAL 500 MILLISECOND),
         CAST(ramt AS DECIMAL(18,2)), batch_id, received_at, 1
  FROM outcomes WHERE outcome = 'DUPLICATE_INTER'),
compared AS (
  SELECT *, lag({sql_key('member_id')}) OVER w AS m, lag(transaction_date) OVER w AS d, lag(transaction_amount) OVER w AS a
  FROM sent WINDOW w AS (PARTITION BY transaction_key ORDER BY later, valid_from, batch_id)),
kept AS (
  SELECT * FROM compared WHERE later = 0 OR {sql_key('member_id')} IS DISTINCT FROM m
    OR transaction_date IS DISTINCT FROM d OR transaction_amount IS DISTINCT FROM a)
SELECT transaction_key, CAST(row_number() OVER w AS INTEGER) AS version, member_id, transaction_date, transaction_amount,
       batch_id, valid_from, lead(later) OVER w IS NULL AS is_current
FROM kept WINDOW w AS (PARTITION BY transaction_key ORDER BY later, valid_from, batch_id)"""

CHECK_CONSTRAINTS_SQL = f"""SELECT 'duplicate_key' AS problem, {sql_key('transaction_id')} AS transaction_key,
       CAST(NULL AS VARCHAR) AS column_name, count(*) AS rows
FROM ledger GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'null_field', NULL, column_name, rows FROM (
  SELECT 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS rows FROM ledger
  UNION ALL SELECT 'member_id', count(*) FILTER (WHERE member_id IS NULL) FROM ledger
  UNION ALL SELECT 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM ledger
  UNION ALL SELECT 'transaction_amount', count(*) FILTER (WHERE transaction_amount IS NULL) FROM ledger
  UNION ALL SELECT 'inserted_at', count(*) FILTER (WHERE inserted_at IS NULL) FROM ledger)
WHERE rows > 0"""

BATCH_RECONCILIATION_SQL = """WITH stored AS (
  SELECT batch_id, count(*) AS stored FROM ledger WHERE batch_id IS NOT NULL GROUP BY batch_id),
logged AS (
  SELECT batch_id,
         count(*) FILTER (WHERE log_type = 'VALIDATION_FAIL') AS validation_failures,
         count(*) FILTER (WHERE log_type = 'DUPLICATE_INTRA') AS intra_batch_duplicates,
         count(*) FILTER (WHERE log_type = 'DUPLICATE_INTER') AS inter_batch_duplicates,
         count(*) FILTER (WHERE log_type = 'INSERT_FAIL') AS insert_failures
  FROM audit_log GROUP BY batch_id),
both_sides AS (
  SELECT coalesce(s.batch_id, l.batch_id) AS batch_id, coalesce(s.stored, 0) AS stored,
         coalesce(l.validation_failures, 0) AS validation_failures,
         coalesce(l.intra_batch_duplicates, 0) AS intra_batch_duplicates,
         coalesce(l.inter_batch_duplicates, 0) AS inter_batch_duplicates,
         coalesce(l.insert_failures, 0) AS insert_failures
  FROM stored s FULL OUTER JOIN logged l ON s.batch_id = l.batch_id)
SELECT x.batch_id, b.channel, b.client, stored, validation_failures, intra_batch_duplicates,
       inter_batch_duplicates, insert_failures,
       stored + validation_failures + intra_batch_duplicates + inter_batch_duplicates + insert_failures AS accounted
FROM both_sides x LEFT JOIN batches b ON x.batch_id = b.batch_id"""

STREAM_HOURLY_FAILURES_SQL = """SELECT date_trunc('hour', logged_at) AS window_start, log_type, count(*) AS entries
FROM audit_log GROUP BY 1, 2"""

RESET_TABLES_SQL = SCAN_LEDGER_SQL + "\nWHERE false"

APPROX_HEAVY_MEMBERS_SQL = f"""WITH n AS (SELECT count(*) AS total FROM batch_records),
per_member AS (
  SELECT {sql_key('member_id')} AS member_key, count(*) AS records
  FROM batch_records WHERE NOT {sql_blank('member_id')} GROUP BY 1)
SELECT member_key, records, records / n.total AS share
FROM per_member, n WHERE records >= 0.01 * n.total"""

_FITTED_CTE = f"""fitted AS (
  SELECT batch_id, transaction_id, member_id,
         date_trunc('second', transaction_date + INTERVAL 500 MILLISECOND) AS transaction_date,
         CASE WHEN abs(round(transaction_amount, 2)) < CAST('10000000000000000' AS DECIMAL(38,2))
              THEN CAST(round(transaction_amount, 2) AS DECIMAL(18,2)) END AS transaction_amount,
         coalesce(transaction_id IS NOT NULL AND member_id IS NOT NULL AND transaction_date IS NOT NULL
                  AND transaction_amount IS NOT NULL AND {sql_u16('transaction_id')} <= 64
                  AND {sql_u16('member_id')} <= 64 AND abs(round(transaction_amount, 2)) < CAST('10000000000000000' AS DECIMAL(38,2)), false) AS fits
  FROM staged_rows)"""

COERCE_STAGED_ROWS_SQL = f"""WITH {_FITTED_CTE}
SELECT batch_id, transaction_id, member_id, transaction_date, transaction_amount, fits FROM fitted"""

STAGED_DUPLICATES_SQL = f"""WITH {_FITTED_CTE},
keyed AS (SELECT *, {sql_fold('rtrim(transaction_id)')} AS transaction_key FROM fitted WHERE fits)
SELECT batch_id, transaction_key, count(*) AS rows, count(*) - 1 AS dropped,
       count(DISTINCT (transaction_id, member_id, transaction_date, transaction_amount)) AS variants
FROM keyed GROUP BY batch_id, transaction_key HAVING count(*) >= 2"""

INSERT_IF_ABSENT_SQL = f"""WITH {_FITTED_CTE},
keyed AS (
  SELECT f.*, b.received_at, {sql_fold('rtrim(f.transaction_id)')} AS transaction_key,
         row_number() OVER (PARTITION BY f.batch_id, {sql_fold('rtrim(f.transaction_id)')}
                            ORDER BY f.transaction_id, f.member_id, f.transaction_date, f.transaction_amount) AS rn
  FROM fitted f LEFT JOIN batches b USING (batch_id) WHERE f.fits),
kept AS (SELECT * FROM keyed WHERE rn = 1),
owner AS (SELECT transaction_key, first(batch_id ORDER BY received_at, batch_id) AS o_batch FROM kept GROUP BY 1),
ledger_keys AS (SELECT DISTINCT {sql_key('transaction_id')} AS transaction_key FROM ledger),
decided AS (
  SELECT k.batch_id,
         CASE WHEN l.transaction_key IS NOT NULL OR o.o_batch <> k.batch_id THEN 'DUPLICATE_INTER' ELSE 'INSERTED' END AS outcome
  FROM kept k JOIN owner o USING (transaction_key) LEFT JOIN ledger_keys l USING (transaction_key)),
all_rows AS (
  SELECT batch_id, 'INSERT_FAIL' AS outcome FROM fitted WHERE NOT fits
  UNION ALL SELECT batch_id, 'DUPLICATE_INTRA' FROM keyed WHERE rn > 1
  UNION ALL SELECT batch_id, outcome FROM decided)
SELECT batch_id, count(*) AS received,
       count(*) FILTER (WHERE outcome = 'INSERT_FAIL') AS insert_failures,
       count(*) FILTER (WHERE outcome = 'DUPLICATE_INTRA') AS intra_batch_duplicates,
       count(*) FILTER (WHERE outcome = 'DUPLICATE_INTER') AS skipped,
       count(*) FILTER (WHERE outcome = 'INSERTED') AS inserted
FROM all_rows GROUP BY batch_id"""

INTER_BATCH_DUPLICATES_SQL = f"""WITH {CHECKED_CTE},
ledger_first AS (
  SELECT {sql_key('transaction_id')} AS tkey,
         first(transaction_id ORDER BY inserted_at, batch_id NULLS FIRST, transaction_id) AS stored_transaction_id
  FROM ledger GROUP BY 1)
SELECT r.batch_id, r.seq, {sql_trim('r.transaction_id')} AS transaction_id, l.stored_transaction_id
FROM ranked r JOIN ledger_first l ON r.tkey = l.tkey
WHERE r.rule IS NULL AND r.rn = 1"""

BATCH_SUMMARY_SQL = INGEST_BATCHES_SQL

TRACE_TRANSACTION_SQL = f"""WITH {OUTCOMES_CTE},
all_keys AS (
  SELECT {sql_key('transaction_id')} AS k FROM ledger
  UNION ALL SELECT {sql_key('transaction_id')} FROM audit_log
  UNION ALL SELECT {sql_key('transaction_id')} FROM batch_records),
traced AS (
  SELECT k FROM all_keys WHERE k IS NOT NULL AND k <> '' GROUP BY k ORDER BY count(*) DESC, k LIMIT 1),
story AS (
  SELECT 'ledger' AS source, batch_id, transaction_id, 'STORED' AS event, inserted_at AS "at"
  FROM ledger WHERE {sql_key('transaction_id')} = (SELECT k FROM traced)
  UNION ALL
  SELECT 'audit_log', batch_id, transaction_id, log_type, logged_at
  FROM audit_log WHERE {sql_key('transaction_id')} = (SELECT k FROM traced)
  UNION ALL
  SELECT 'batch_records', batch_id, transaction_id, outcome, received_at
  FROM outcomes WHERE {sql_key('transaction_id')} = (SELECT k FROM traced))
SELECT source, batch_id, transaction_id, event, "at" FROM story ORDER BY "at", source, batch_id"""

REFERENCE_SQL: dict[str, str] = {
    "suspected_double_payments": SUSPECTED_DOUBLE_PAYMENTS_SQL,
    "reprocess_rejected": REPROCESS_REJECTED_SQL,
    "apply_corrections": APPLY_CORRECTIONS_SQL,
    "inter_batch_duplicates": INTER_BATCH_DUPLICATES_SQL,
    "batch_summary": BATCH_SUMMARY_SQL,
    "trace_transaction": TRACE_TRANSACTION_SQL,
    "validate_records": VALIDATE_RECORDS_SQL,
    "dedupe_first_wins": DEDUPE_FIRST_WINS_SQL,
    "classify_records": CLASSIFY_RECORDS_SQL,
    "new_rows": NEW_ROWS_SQL,
    "ingest_log_rows": INGEST_LOG_ROWS_SQL,
    "ingest_batches": INGEST_BATCHES_SQL,
    "ingest_batch": INGEST_BATCH_SQL,
    "duplicate_origin": DUPLICATE_ORIGIN_SQL,
    "client_failure_rates": CLIENT_FAILURE_RATES_SQL,
    "member_totals_after_ingest": MEMBER_TOTALS_AFTER_INGEST_SQL,
    "rule_failure_counts": RULE_FAILURE_COUNTS_SQL,
    "record_lateness": RECORD_LATENESS_SQL,
    "scan_ledger": SCAN_LEDGER_SQL,
    "list_transactions": LIST_TRANSACTIONS_SQL,
    "recent_transactions": RECENT_TRANSACTIONS_SQL,
    "recent_log": RECENT_LOG_SQL,
    "batch_log": BATCH_LOG_SQL,
    "log_summary": LOG_SUMMARY_SQL,
    "member_totals": MEMBER_TOTALS_SQL,
    "top_members_by_amount": TOP_MEMBERS_BY_AMOUNT_SQL,
    "member_lookup": MEMBER_LOOKUP_SQL,
    "member_spelling_variants": MEMBER_SPELLING_VARIANTS_SQL,
    "daily_ingest_totals": DAILY_INGEST_TOTALS_SQL,
    "monthly_totals": MONTHLY_TOTALS_SQL,
    "member_recent_activity": MEMBER_RECENT_ACTIVITY_SQL,
    "ignored_corrections": IGNORED_CORRECTIONS_SQL,
    "check_constraints": CHECK_CONSTRAINTS_SQL,
    "batch_reconciliation": BATCH_RECONCILIATION_SQL,
    "coerce_staged_rows": COERCE_STAGED_ROWS_SQL,
    "staged_duplicates": STAGED_DUPLICATES_SQL,
    "insert_if_absent": INSERT_IF_ABSENT_SQL,
    "approx_heavy_members": APPROX_HEAVY_MEMBERS_SQL,
    "ingest_stream": INGEST_STREAM_SQL,
    "stream_member_totals": STREAM_MEMBER_TOTALS_SQL,
    "stream_hourly_failures": STREAM_HOURLY_FAILURES_SQL,
    "reset_tables": RESET_TABLES_SQL,
}
