"""DuckDB statements that state, independently of the Spark code, what jobs return.

Each constant is one standalone statement over the input tables registered as views
under their own names; the test suite runs both and compares. Shared pieces (the current
version of each record, kept lines, latest snapshots) are written once here and
composed into the statements.
"""

from __future__ import annotations

_STRICT_DATE = ("CASE WHEN regexp_full_match({0}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
                "THEN try_cast({0} AS DATE) END")


def _strict_date(expr: str) -> str:
    return _STRICT_DATE.format(expr)


# One row per raw_id with the fields that order versions.
_PARSED = """
parsed AS (
  SELECT raw_id, corp, entity, pull_mode, window_start, window_end, page, pulled_at, payload,
         json_extract_string(payload, '$.Id') AS record_id,
         try_cast(json_extract_string(payload, '$.SyncToken') AS INTEGER) AS sync_token,
         try_cast(json_extract_string(payload, '$.MetaData.LastUpdatedTime') AS TIMESTAMPTZ)
           AS last_updated
  FROM (SELECT *, row_number() OVER (PARTITION BY raw_id ORDER BY raw_id) AS k FROM entity_raw)
  WHERE k = 1 AND json_valid(payload)
)"""

# Current version per corp, entity and Id.
_CURRENT = _PARSED + """,
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY corp, entity, record_id
      ORDER BY last_updated DESC NULLS LAST, sync_token DESC NULLS LAST,
               pulled_at DESC, raw_id DESC) AS rn
    FROM parsed WHERE record_id IS NOT NULL)
  WHERE rn = 1
)"""

CURRENT_RECORDS = "WITH " + _CURRENT + f"""
SELECT corp, entity, record_id, sync_token, last_updated,
       {_strict_date("json_extract_string(payload, '$.TxnDate')")} AS txn_date,
       try_cast(json_extract_string(payload, '$.TotalAmt') AS DECIMAL(18,2)) AS total_amt,
       coalesce(json_array_length(json_extract(payload, '$.Line')), 0)::INTEGER AS line_count,
       raw_id, payload
FROM current"""

_INITIAL = ("CASE entity WHEN 'Invoice' THEN 'I' WHEN 'SalesReceipt' THEN 'S' "
            "WHEN 'CreditMemo' THEN 'C' WHEN 'Bill' THEN 'B' WHEN 'Purchase' THEN 'P' "
            "WHEN 'VendorCredit' THEN 'V' WHEN 'JournalEntry' THEN 'J' WHEN 'Deposit' THEN 'D' END")

_LATEST_SNAPSHOT = """
latest AS (
  SELECT s.* FROM dim_snapshots s
  JOIN (SELECT corp, max(extracted_at) AS m FROM dim_snapshots GROUP BY corp) t
    ON s.corp = t.corp AND s.extracted_at = t.m
),
items AS (
  SELECT corp, corp || json_extract_string(payload, '$.Id') AS ItemID,
         corp || json_extract_string(payload, '$.IncomeAccountRef.value') AS IncomeAccountID,
         corp || json_extract_string(payload, '$.ExpenseAccountRef.value') AS ExpenseAccountID
  FROM latest WHERE dimension = 'Item'
)"""

# Kept lines of current records, with the line's own detail object.
_LINES = _CURRENT + "," + _LATEST_SNAPSHOT + f""",
lines AS (
  SELECT c.corp, c.entity, c.record_id, c.payload, l.line,
         json_extract_string(l.line, '$.DetailType') AS dtype,
         json_extract(l.line, '$.' || coalesce(json_extract_string(l.line, '$.DetailType'), 'x'))
           AS detail,
         {_INITIAL} || '-' || c.record_id || '-' || json_extract_string(l.line, '$.Id')
           AS TransactionID,
         c.corp || c.record_id AS TransactionID_partial,
         CASE WHEN json_extract_string(c.payload, '$.DocNumber') IS NOT NULL
              THEN c.corp || '-' || json_extract_string(c.payload, '$.DocNumber') END AS DocNumber,
         {_strict_date("json_extract_string(c.payload, '$.TxnDate')")} AS TxnDate,
         json_extract_string(c.payload, '$.DepartmentRef.name') AS location,
         json_extract_string(c.payload, '$.CurrencyRef.value') AS currency,
         try_cast(json_extract_string(l.line, '$.Amount') AS DECIMAL(18,2)) AS Line_Amount
  FROM current c,
       LATERAL (SELECT unnest(json_extract(c.payload, '$.Line[*]')) AS line) l
  WHERE json_extract_string(l.line, '$.Id') IS NOT NULL
    AND coalesce(json_extract_string(l.line, '$.DetailType'), '')
        NOT IN ('DescriptionOnly', 'SubTotalLineDetail')
)"""

_SALES_CTE = """
sales AS (
  SELECT l.corp, l.entity, l.TransactionID, l.TransactionID_partial, l.DocNumber, l.TxnDate,
         l.corp || json_extract_string(l.payload, '$.CustomerRef.value') AS CustomerID,
         l.corp || json_extract_string(l.line, '$.SalesItemLineDetail.ItemRef.value') AS ItemID,
         i.IncomeAccountID AS AccID,
         l.corp || json_extract_string(l.detail, '$.ClassRef.value') AS ClassID,
         json_extract_string(l.detail, '$.ClassRef.name') AS Class,
         l.location, l.currency, l.Line_Amount, l.payload
  FROM lines l
  LEFT JOIN items i ON i.corp = l.corp
       AND i.ItemID = l.corp || json_extract_string(l.line, '$.SalesItemLineDetail.ItemRef.value')
  WHERE l.entity IN ('Invoice', 'SalesReceipt', 'CreditMemo')
)"""

_EXPENSES_CTE = """
expenses AS (
  SELECT l.corp, l.entity, l.TransactionID, l.TransactionID_partial, l.DocNumber, l.TxnDate,
         coalesce(l.corp || json_extract_string(l.payload, '$.VendorRef.value'),
                  CASE WHEN json_extract_string(l.payload, '$.EntityRef.type') = 'Vendor'
                       THEN l.corp || json_extract_string(l.payload, '$.EntityRef.value') END) AS VendorID,
         CASE WHEN json_extract_string(l.payload, '$.EntityRef.type') = 'Employee'
              THEN l.corp || json_extract_string(l.payload, '$.EntityRef.value') END AS EmployeeID,
         l.corp || json_extract_string(l.line, '$.ItemBasedExpenseLineDetail.ItemRef.value') AS ItemID,
         CASE WHEN l.dtype = 'ItemBasedExpenseLineDetail' THEN i.ExpenseAccountID
              ELSE l.corp || json_extract_string(l.line, '$.AccountBasedExpenseLineDetail.AccountRef.value')
         END AS AccID,
         l.corp || json_extract_string(l.detail, '$.ClassRef.value') AS ClassID,
         json_extract_string(l.detail, '$.ClassRef.name') AS Class,
         l.location, l.currency, l.Line_Amount, l.payload
  FROM lines l
  LEFT JOIN items i ON i.corp = l.corp AND l.dtype = 'ItemBasedExpenseLineDetail'
       AND i.ItemID = l.corp || json_extract_string(l.line, '$.ItemBasedExpenseLineDetail.ItemRef.value')
  WHERE l.entity IN ('Bill', 'Purchase', 'VendorCredit')
)"""

_SALES = _LINES + "," + _SALES_CTE
_EXPENSES = _LINES + "," + _EXPENSES_CTE
_BOTH = _LINES + "," + _SALES_CTE + "," + _EXPENSES_CTE

_SALES_COLS = ("corp, entity, TransactionID, TransactionID_partial, DocNumber, TxnDate, CustomerID, "
               "ItemID, AccID, ClassID, Class, location, currency, Line_Amount")
_EXPENSE_COLS = ("corp, entity, TransactionID, TransactionID_partial, DocNumber, TxnDate, VendorID, "
                 "EmployeeID, ItemID, AccID, ClassID, Class, location, currency, Line_Amount")

SALES_LINES = "WITH " + _SALES + f"\nSELECT {_SALES_COLS} FROM sales"
EXPENSE_LINES = "WITH " + _EXPENSES + f"\nSELECT {_EXPENSE_COLS} FROM expenses"

JOURNAL_LINES = "WITH " + _LINES + """
SELECT corp, entity, TransactionID, TransactionID_partial, DocNumber, TxnDate,
       corp || json_extract_string(detail, '$.AccountRef.value') AS AccID,
       CASE WHEN entity = 'JournalEntry' THEN json_extract_string(detail, '$.PostingType') END
         AS posting_type,
       CASE WHEN json_extract_string(detail, '$.Entity.Type') = 'Vendor'
            THEN corp || json_extract_string(detail, '$.Entity.EntityRef.value') END AS VendorID,
       CASE WHEN json_extract_string(detail, '$.Entity.Type') = 'Customer'
            THEN corp || json_extract_string(detail, '$.Entity.EntityRef.value') END AS CustomerID,
       CASE WHEN json_extract_string(detail, '$.Entity.Type') = 'Employee'
            THEN corp || json_extract_string(detail, '$.Entity.EntityRef.value') END AS EmployeeID,
       corp || json_extract_string(detail, '$.ClassRef.value') AS ClassID,
       location, Line_Amount
FROM lines WHERE entity IN ('JournalEntry', 'Deposit')"""

_MARKS = """
marks AS (
  SELECT corp, entity, max(high_mark) AS mark FROM load_runs
  WHERE status = 'succeeded' AND source = 'books_api' GROUP BY corp, entity
)"""

CHANGED_SINCE = "WITH " + _PARSED + "," + _MARKS + """
SELECT p.raw_id, p.corp, p.entity, p.record_id, p.last_updated, m.mark
FROM parsed p LEFT JOIN marks m ON m.corp = p.corp AND m.entity = p.entity
WHERE m.mark IS NULL OR p.last_updated IS NULL OR p.last_updated > m.mark"""

NEXT_LOAD_MARKS = "WITH " + _PARSED + "," + _MARKS + """
SELECT p.corp, p.entity, max(m.mark) AS old_mark,
       greatest(max(m.mark), max(p.last_updated)) AS new_mark,
       count(DISTINCT CASE WHEN m.mark IS NULL OR p.last_updated > m.mark THEN p.raw_id END) AS changed
FROM parsed p LEFT JOIN marks m ON m.corp = p.corp AND m.entity = p.entity
GROUP BY p.corp, p.entity"""

EXTRACT_WINDOW = "WITH " + _PARSED + f""",
dated AS (
  SELECT raw_id, corp, entity,
         CASE WHEN entity IN ('Invoice', 'Bill', 'Purchase') THEN 'TxnDate'
              WHEN entity = 'JournalEntry' THEN 'LastUpdatedTime' END AS selected_by,
         CASE WHEN entity IN ('Invoice', 'Bill', 'Purchase')
                THEN {_strict_date("json_extract_string(payload, '$.TxnDate')")}
              WHEN entity = 'JournalEntry' THEN CAST(timezone('UTC', last_updated) AS DATE) END AS d
  FROM parsed
)
SELECT raw_id, corp, entity, selected_by,
       CASE WHEN d >= DATE '2025-01-01' AND d < DATE '2025-04-01' THEN DATE '2025-01-01'
            ELSE DATE '2025-10-01' END AS window_start
FROM dated
WHERE (d >= DATE '2025-01-01' AND d < DATE '2025-04-01')
   OR (d >= DATE '2025-10-01' AND d < DATE '2026-01-01')"""

LATE_ARRIVALS = "WITH " + _PARSED + """
SELECT corp, entity,
       count(*) FILTER (WHERE epoch_us(pulled_at) - epoch_us(last_updated) > 30 * 86400000000)
         AS late_records,
       floor(max(epoch_us(pulled_at) - epoch_us(last_updated)) / 86400000000)::INTEGER AS max_lag_days,
       count(*) AS records
FROM parsed WHERE last_updated IS NOT NULL
GROUP BY corp, entity
HAVING count(*) FILTER (WHERE epoch_us(pulled_at) - epoch_us(last_updated) > 30 * 86400000000) > 0"""

ENTITY_VERSION_AUDIT = """
WITH p AS (
  SELECT raw_id, corp, entity, payload, json_extract_string(payload, '$.Id') AS record_id,
         try_cast(json_extract_string(payload, '$.MetaData.LastUpdatedTime') AS TIMESTAMPTZ) AS lu
  FROM (SELECT *, row_number() OVER (PARTITION BY raw_id ORDER BY raw_id) AS k FROM entity_raw)
  WHERE k = 1
),
rec AS (
  SELECT corp, entity, record_id, count(DISTINCT payload) AS versions, max(lu) AS latest
  FROM p WHERE record_id IS NOT NULL GROUP BY ALL
),
ties AS (
  SELECT p.corp, p.entity, p.record_id, count(DISTINCT p.payload) AS n
  FROM p JOIN rec r USING (corp, entity, record_id) WHERE p.lu = r.latest GROUP BY ALL
),
per AS (
  SELECT r.corp, r.entity, count(*) AS records,
         count(*) FILTER (WHERE r.versions >= 2) AS multi_version,
         count(*) FILTER (WHERE t.n >= 2) AS latest_ties
  FROM rec r LEFT JOIN ties t USING (corp, entity, record_id) GROUP BY ALL
)
SELECT corp, entity, coalesce(per.records, 0) AS records, count(DISTINCT raw_id) AS pulled,
       count(DISTINCT payload) AS distinct_versions,
       coalesce(per.multi_version, 0) AS multi_version, coalesce(per.latest_ties, 0) AS latest_ties
FROM p LEFT JOIN per USING (corp, entity)
GROUP BY corp, entity, per.records, per.multi_version, per.latest_ties"""

BRONZE_LAND = """
SELECT raw_id, entity, corp, year(window_start)::INTEGER AS year, month(window_start)::INTEGER AS month,
       (1 + floor((row_number() OVER (PARTITION BY entity, corp, year(window_start), month(window_start)
                                      ORDER BY raw_id) - 1) / 100))::INTEGER AS page,
       payload
FROM (SELECT *, row_number() OVER (PARTITION BY raw_id ORDER BY raw_id) AS k FROM entity_raw)
WHERE k = 1 AND pull_mode = 'window'"""

LOAD_HEALTH = """
WITH per AS (
  SELECT corp, source, entity,
         max(finished_at) FILTER (WHERE status = 'succeeded') AS last_success,
         max(high_mark) FILTER (WHERE status = 'succeeded') AS mark,
         max(started_at) FILTER (WHERE status = 'succeeded') AS ok_start,
         count(*) FILTER (WHERE status = 'running') AS running
  FROM load_runs GROUP BY ALL
)
SELECT p.corp, p.source, p.entity, p.last_success, p.mark,
       (SELECT count(*) FROM load_runs f WHERE f.corp = p.corp AND f.source = p.source
          AND f.entity = p.entity AND f.status = 'failed'
          AND (p.ok_start IS NULL OR f.started_at > p.ok_start)) AS failures_since,
       p.running,
       (p.last_success IS NULL OR p.last_success < TIMESTAMPTZ '2026-04-01 00:00:00+00') AS stale
FROM per p"""

ACCOUNT_DIM = "WITH " + _LATEST_SNAPSHOT + """
SELECT corp, corp || json_extract_string(payload, '$.Id') AS AccID,
       json_extract_string(payload, '$.AcctNum') || ' ' || json_extract_string(payload, '$.Name') AS acc_full,
       json_extract_string(payload, '$.AccountType') AS account_type,
       corp || json_extract_string(payload, '$.ParentRef.value') AS parent_AccID,
       CAST(json_extract(payload, '$.Active') AS BOOLEAN) AS active, extracted_at
FROM latest WHERE dimension = 'Account'"""

ITEM_DIM = "WITH " + _LATEST_SNAPSHOT + """
SELECT l.corp AS Corp, i.ItemID, i.IncomeAccountID, i.ExpenseAccountID,
       json_extract_string(l.payload, '$.Name') AS name,
       CAST(json_extract(l.payload, '$.Active') AS BOOLEAN) AS active
FROM latest l JOIN items i ON i.corp = l.corp AND i.ItemID = l.corp || json_extract_string(l.payload, '$.Id')
WHERE l.dimension = 'Item'"""

PARTY_DIM = "WITH " + _LATEST_SNAPSHOT + """
SELECT corp, dimension AS party_type, corp || json_extract_string(payload, '$.Id') AS PartyID,
       json_extract_string(payload, '$.DisplayName') AS display_name,
       CAST(json_extract(payload, '$.Active') AS BOOLEAN) AS active
FROM latest WHERE dimension IN ('Vendor', 'Customer')"""

CLASS_LOCATION_DIM = "WITH " + _LATEST_SNAPSHOT + """
SELECT corp, CASE dimension WHEN 'Class' THEN 'class' ELSE 'location' END AS kind,
       corp || json_extract_string(payload, '$.Id') AS DimID,
       json_extract_string(payload, '$.Name') AS name,
       CAST(json_extract(payload, '$.Active') AS BOOLEAN) AS active
FROM latest WHERE dimension IN ('Class', 'Department')"""

TERM_DIM = "WITH " + _LATEST_SNAPSHOT + """
SELECT corp, TermID || '-' || coalesce(name, '') AS TermKey, TermID, name, active FROM (
  SELECT corp, corp || json_extract_string(payload, '$.Id') AS TermID, json_extract_string(payload, '$.Name') AS name,
         CAST(json_extract(payload, '$.Active') AS BOOLEAN) AS active, snap_row_id
  FROM latest WHERE dimension = 'Term')
QUALIFY row_number() OVER (PARTITION BY corp, TermID, name ORDER BY snap_row_id DESC) = 1"""

DIMENSION_SNAPSHOT = """
SELECT s.snap_row_id, s.corp, s.dimension, json_extract_string(s.payload, '$.Id') AS record_id,
       s.extracted_at, s.payload
FROM dim_snapshots s
JOIN (SELECT corp, max(extracted_at) AS m FROM dim_snapshots
      WHERE extracted_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY corp) t
  ON s.corp = t.corp AND s.extracted_at = t.m"""

RULE_CLASSIFY = "WITH " + _LATEST_SNAPSHOT + """,
acc AS (
  SELECT corp, corp || json_extract_string(payload, '$.Id') AS AccID,
         json_extract_string(payload, '$.AcctNum') || ' ' || json_extract_string(payload, '$.Name') AS acc_full
  FROM latest WHERE dimension = 'Account'
),
hits AS (
  SELECT a.AccID, r.label, r.rule_id,
         row_number() OVER (PARTITION BY a.AccID ORDER BY r.priority, r.rule_id) AS rn
  FROM acc a JOIN class_rules r ON regexp_matches(a.acc_full, r.pattern)
)
SELECT a.corp, a.AccID, a.acc_full, h.label, h.rule_id
FROM acc a LEFT JOIN hits h ON h.AccID = a.AccID AND h.rn = 1"""

ALLOCATION_SHARES = """
WITH head AS (
  SELECT location, year_month_key, operation_mode, coalesce(sum(head_count), 0)::BIGINT AS head
  FROM herd_counts GROUP BY ALL
),
tot AS (SELECT *, sum(head) OVER (PARTITION BY location, year_month_key) AS total FROM head)
SELECT location, year_month_key, operation_mode, head, head / total AS perc FROM tot WHERE total > 0"""

HERD_GAP_MONTHS = """
WITH b AS (
  SELECT location, CAST(min(year_month_key) || '-01' AS DATE) AS lo,
         CAST(max(year_month_key) || '-01' AS DATE) AS hi
  FROM herd_counts GROUP BY location
),
m AS (
  SELECT location, strftime(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)), '%Y-%m') AS ym FROM b
),
t AS (
  SELECT location, year_month_key, coalesce(sum(head_count), 0) AS total
  FROM herd_counts GROUP BY ALL
)
SELECT m.location, m.ym AS year_month_key,
       CASE WHEN t.total IS NULL THEN 'no_rows' ELSE 'zero_total' END AS reason
FROM m LEFT JOIN t ON t.location = m.location AND t.year_month_key = m.ym
WHERE t.total IS NULL OR t.total = 0"""

_RATES = """
rates AS (
  SELECT rate_date, arg_max(rate, (fetched_at, rate_id)) AS rate
  FROM fx_rates WHERE rate IS NOT NULL AND base_currency = 'USD' AND quote_currency = 'CAD'
  GROUP BY rate_date
)"""

FX_DAILY_FILLED = "WITH " + _RATES + """,
days AS (
  SELECT CAST(unnest(generate_series((SELECT min(rate_date) FROM rates), DATE '2026-04-30',
                                     INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT d.day, r.rate_date, r.rate, r.rate_date <> d.day AS filled
FROM days d ASOF JOIN rates r ON d.day >= r.rate_date"""

COMPANY_FISCAL_YEARS = """
SELECT corp, fy::INTEGER AS fiscal_year, coalesce(fiscal_cutoff, 11)::INTEGER AS cutoff,
       make_date(fy - 1, coalesce(fiscal_cutoff, 11), 1) AS start,
       CAST(make_date(fy, coalesce(fiscal_cutoff, 11), 1) - INTERVAL 1 DAY AS DATE) AS "end"
FROM company_realms, (SELECT unnest([2023, 2024, 2025, 2026]) AS fy)"""

PERIOD_CALENDAR = """
SELECT corp AS company, q AS start, CAST(q + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS "end"
FROM company_realms,
     (SELECT CAST(unnest(generate_series(DATE '2024-10-01', DATE '2026-04-01', INTERVAL 3 MONTH)) AS DATE) AS q)"""

PERIOD_CALENDAR_GRAIN = """
SELECT corp AS company, 'pl' AS dataset, m AS period_start,
       CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS period_end,
       (year(m) + CASE WHEN month(m) >= 11 THEN 1 ELSE 0 END)::INTEGER AS fiscal_year
FROM company_realms,
     (SELECT CAST(unnest(generate_series(DATE '2024-11-01', DATE '2026-10-01', INTERVAL 1 MONTH)) AS DATE) AS m)"""

_INVOICES = _CURRENT + """,
inv AS (
  SELECT corp, record_id AS invoice_id,
         try_cast(json_extract_string(payload, '$.TotalAmt') AS DECIMAL(18,2)) AS total,
         """ + _strict_date("json_extract_string(payload, '$.TxnDate')") + """ AS txn_date
  FROM current WHERE entity = 'Invoice'
),
paylines AS (
  SELECT c.corp, unnest(json_extract(c.payload, '$.Line[*]')) AS line FROM current c
  WHERE c.entity = 'Payment'
),
links AS (
  SELECT corp, try_cast(json_extract_string(line, '$.Amount') AS DECIMAL(18,2)) AS amt,
         unnest(json_extract(line, '$.LinkedTxn[*]')) AS l
  FROM paylines
),
paid AS (
  SELECT corp, json_extract_string(l, '$.TxnId') AS invoice_id, sum(amt) AS paid
  FROM links WHERE json_extract_string(l, '$.TxnType') = 'Invoice' GROUP BY ALL
),
status AS (
  SELECT i.corp, i.invoice_id, i.total, coalesce(p.paid, 0)::DECIMAL(18,2) AS paid,
         (i.total - coalesce(p.paid, 0))::DECIMAL(18,2) AS open, i.txn_date
  FROM inv i LEFT JOIN paid p USING (corp, invoice_id)
)"""

INVOICE_PAYMENT_STATUS = "WITH " + _INVOICES + """
SELECT corp, invoice_id, total, paid, open,
       CASE WHEN open > 0 THEN 'open' WHEN open = 0 THEN 'paid' WHEN open < 0 THEN 'overpaid' END AS status
FROM status"""

RECEIVABLES_AGING = "WITH " + _INVOICES + """,
aged AS (
  SELECT corp, open, DATE '2026-03-31' - txn_date AS age FROM status
  WHERE open > 0 AND txn_date IS NOT NULL AND txn_date <= DATE '2026-03-31'
)
SELECT corp, CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
                  WHEN age <= 90 THEN '61-90' ELSE '90+' END AS bucket,
       count(*) AS invoices, sum(open)::DECIMAL(18,2) AS open_total
FROM aged GROUP BY ALL"""

PAYMENT_ACCOUNT_BREAKDOWN = "WITH " + _SALES + """,
pay_lines AS (
  SELECT corp, record_id, payload, unnest(json_extract(payload, '$.Line[*]')) AS line
  FROM current WHERE entity = 'Payment'
),
pay_links AS (
  SELECT corp, record_id, payload, line, unnest(json_extract(line, '$.LinkedTxn[*]')) AS link FROM pay_lines
),
applied AS (
  SELECT corp, record_id AS payment_id, json_extract_string(link, '$.TxnId') AS invoice_id,
         max(""" + _strict_date("json_extract_string(payload, '$.TxnDate')") + """) AS paid_on,
         CAST(100 * coalesce(sum(try_cast(json_extract_string(line, '$.Amount') AS DECIMAL(18,2))), 0) AS HUGEINT) AS c
  FROM pay_links WHERE json_extract_string(link, '$.TxnType') = 'Invoice' GROUP BY 1, 2, 3
),
sold AS (
  SELECT corp, TransactionID_partial AS invoice, AccID, CAST(100 * coalesce(sum(Line_Amount), 0) AS HUGEINT) AS s
  FROM sales WHERE entity = 'Invoice' GROUP BY 1, 2, 3
),
usable AS (
  SELECT *, sum(s) OVER (PARTITION BY corp, invoice) AS t,
         row_number() OVER (PARTITION BY corp, invoice ORDER BY s DESC, AccID NULLS LAST) AS place
  FROM sold QUALIFY t <> 0
),
shares AS (
  SELECT a.*, u.AccID, u.place,
         CASE WHEN u.t IS NULL THEN a.c ELSE sign(a.c) * sign(u.s) * sign(u.t)
           * ((2 * abs(a.c) * abs(u.s) + abs(u.t)) // (2 * abs(u.t))) END AS share
  FROM applied a LEFT JOIN usable u ON u.corp = a.corp AND u.invoice = a.corp || a.invoice_id
)
SELECT corp, payment_id, invoice_id, AccID, paid_on,
       CAST((share + CASE WHEN coalesce(place, 1) = 1
                     THEN c - sum(share) OVER (PARTITION BY corp, payment_id, invoice_id) ELSE 0 END) / 100
            AS DECIMAL(18,2)) AS amount
FROM shares"""

CLOSED_YEAR_CHANGES = "WITH " + _PARSED + f""",
versions AS (
  SELECT corp, entity, record_id, last_updated, sync_token,
         try_cast(json_extract_string(payload, '$.TotalAmt') AS DECIMAL(18,2)) AS total,
         {_strict_date("json_extract_string(payload, '$.TxnDate')")} AS day
  FROM parsed WHERE record_id IS NOT NULL AND last_updated IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY corp, entity, record_id, last_updated, sync_token
                             ORDER BY pulled_at DESC, raw_id DESC) = 1
),
pairs AS (
  SELECT *, lag(total) OVER w AS old, lag(day) OVER w AS old_day FROM versions
  WINDOW w AS (PARTITION BY corp, entity, record_id ORDER BY last_updated, sync_token NULLS FIRST)
),
years AS (SELECT *, CAST(year(old_day + INTERVAL 2 MONTH) AS INTEGER) AS fiscal_year FROM pairs WHERE old_day IS NOT NULL)
SELECT corp, entity, record_id, last_updated AS changed_at, sync_token, fiscal_year, old AS old_total,
       total AS new_total, CAST(coalesce(total, 0) - coalesce(old, 0) AS DECIMAL(18,2)) AS delta
FROM years
WHERE total IS DISTINCT FROM old AND last_updated AT TIME ZONE 'UTC' >= make_date(fiscal_year, 11, 1)"""

_GROUPS = """
groups AS (
  SELECT contract, member, CASE WHEN count(DISTINCT group_name) = 1 THEN max(group_name) END AS group_name
  FROM group_contract GROUP BY ALL
)"""

CONTRACT_MAP = "WITH " + _EXPENSES + "," + _GROUPS + """
SELECT e.corp, e.TransactionID, e.location, g.group_name
FROM expenses e LEFT JOIN groups g ON g.contract = 'location' AND g.member = e.location"""

_SIGNED = _BOTH + "," + _GROUPS + """,
signed AS (
  SELECT corp, TransactionID, TxnDate, location, Class,
         CASE WHEN left(TransactionID, 1) IN ('I', 'S', 'V') THEN Line_Amount ELSE -Line_Amount END AS amt,
         (year(TxnDate) + CASE WHEN month(TxnDate) >= 11 THEN 1 ELSE 0 END)::INTEGER AS fiscal_year
  FROM (SELECT corp, TransactionID, TxnDate, location, Class, Line_Amount FROM sales
        UNION ALL SELECT corp, TransactionID, TxnDate, location, Class, Line_Amount FROM expenses)
  WHERE TxnDate IS NOT NULL
)"""

LOCATION_GROUP_PNL = "WITH " + _SIGNED + """
SELECT g.group_name, s.fiscal_year, coalesce(sum(s.amt), 0)::DECIMAL(18,2) AS net, count(*) AS lines
FROM signed s LEFT JOIN groups g ON g.contract = 'location' AND g.member = s.location
GROUP BY ALL"""

COMMODITY_GROUP_PNL = "WITH " + _SIGNED + """
SELECT g.group_name, s.fiscal_year, coalesce(sum(s.amt), 0)::DECIMAL(18,2) AS net, count(*) AS lines
FROM signed s LEFT JOIN groups g ON g.contract = 'commodity' AND g.member = s.Class
GROUP BY ALL"""

_FX = _BOTH + "," + _RATES + """,
fxl AS (
  SELECT l.corp, l.TransactionID, l.TxnDate, l.currency, l.Line_Amount,
         CASE WHEN l.currency = 'USD' THEN r.rate WHEN l.currency = 'CAD' THEN 1 END::DECIMAL(18,6) AS rate
  FROM (SELECT corp, TransactionID, TxnDate, currency, Line_Amount FROM sales
        UNION ALL SELECT corp, TransactionID, TxnDate, currency, Line_Amount FROM expenses) l
  ASOF LEFT JOIN rates r ON l.TxnDate >= r.rate_date
),
fx AS (SELECT *, round(Line_Amount * rate, 2)::DECIMAL(18,2) AS amount_cad FROM fxl)"""

FX_CONVERT = "WITH " + _FX + """
SELECT corp, TransactionID, currency, Line_Amount, rate, amount_cad FROM fx"""

SALES_CAD_BY_YEAR = "WITH " + _FX + """
SELECT corp, (year(TxnDate) + CASE WHEN month(TxnDate) >= 11 THEN 1 ELSE 0 END)::INTEGER AS fiscal_year,
       coalesce(sum(CASE WHEN left(TransactionID, 1) = 'C' THEN -amount_cad ELSE amount_cad END), 0)
         ::DECIMAL(18,2) AS sales_cad,
       count(*) FILTER (WHERE amount_cad IS NULL) AS unconverted
FROM fx WHERE left(TransactionID, 1) IN ('I', 'S', 'C') AND TxnDate IS NOT NULL
GROUP BY ALL"""

TOP_CUSTOMERS_BY_REVENUE = "WITH " + _SALES + """,
rev AS (
  SELECT corp, (year(TxnDate) + CASE WHEN month(TxnDate) >= 11 THEN 1 ELSE 0 END)::INTEGER AS fiscal_year,
         CustomerID,
         sum(CASE WHEN left(TransactionID, 1) = 'C' THEN -Line_Amount ELSE Line_Amount END) AS revenue
  FROM sales WHERE CustomerID IS NOT NULL AND TxnDate IS NOT NULL GROUP BY ALL
)
SELECT corp, fiscal_year, rank::INTEGER AS rank, CustomerID, revenue::DECIMAL(18,2) AS revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY corp, fiscal_year ORDER BY revenue DESC, CustomerID) AS rank
  FROM rev) WHERE rank <= 5"""

TOP_VENDORS_BY_SPEND = "WITH " + _EXPENSES + """,
sp AS (
  SELECT corp, (year(TxnDate) + CASE WHEN month(TxnDate) >= 11 THEN 1 ELSE 0 END)::INTEGER AS fiscal_year,
         VendorID,
         sum(CASE WHEN left(TransactionID, 1) = 'V' THEN -Line_Amount ELSE Line_Amount END) AS spend
  FROM expenses WHERE VendorID IS NOT NULL AND TxnDate IS NOT NULL GROUP BY ALL
)
SELECT corp, fiscal_year, rank::INTEGER AS rank, VendorID, spend::DECIMAL(18,2) AS spend FROM (
  SELECT *, row_number() OVER (PARTITION BY corp, fiscal_year ORDER BY spend DESC, VendorID) AS rank
  FROM sp) WHERE rank <= 5"""

_BRIDGE = _BOTH + """,
bridge AS (
  SELECT split_part(f.TransactionID, '-', 2) AS TransactionID,
         f.corp || json_extract_string(l, '$.TxnId') AS TxnId,
         json_extract_string(l, '$.TxnType') AS TxnType, f.AccID, f.corp AS Corp
  FROM (SELECT corp, TransactionID, AccID, payload FROM sales
        UNION ALL SELECT corp, TransactionID, AccID, payload FROM expenses) f,
       LATERAL (SELECT unnest(json_extract(f.payload, '$.LinkedTxn[*]')) AS l)
)"""

LINKED_TXN = "WITH " + _BRIDGE + "\nSELECT TransactionID, TxnId, TxnType, AccID, Corp FROM bridge"

LINKED_TXN_FIRST = "WITH " + _BRIDGE + """
SELECT TxnId, TransactionID, TxnType, AccID, Corp FROM (
  SELECT *, row_number() OVER (PARTITION BY TxnId ORDER BY AccID NULLS LAST, TransactionID, TxnType) AS rn
  FROM bridge) WHERE rn = 1"""

MAPPING_CHECK = "WITH " + _CURRENT + """,
contract AS (SELECT member, count(DISTINCT group_name) AS n_groups FROM group_contract
             WHERE contract = 'location' GROUP BY member),
used AS (SELECT json_extract_string(payload, '$.DepartmentRef.name') AS member, count(*) AS n_records
         FROM current WHERE json_extract_string(payload, '$.DepartmentRef.name') IS NOT NULL GROUP BY 1),
both_ AS (
  SELECT coalesce(c.member, u.member) AS member, coalesce(c.n_groups, 0) AS n_groups,
         coalesce(u.n_records, 0) AS n_records, c.member IS NOT NULL AS in_contract
  FROM contract c FULL JOIN used u ON c.member = u.member
)
SELECT member, 'multi_group' AS issue, n_groups, n_records FROM both_ WHERE n_groups > 1
UNION ALL SELECT member, 'unused', n_groups, n_records FROM both_ WHERE in_contract AND n_records = 0
UNION ALL SELECT member, 'unmapped', n_groups, n_records FROM both_ WHERE n_records > 0 AND n_groups = 0"""

REFERENCE_INTEGRITY = "WITH " + _BOTH + """,
dims AS (SELECT DISTINCT corp, lower(dimension) AS ref_type, corp || json_extract_string(payload, '$.Id') AS ref_id
         FROM latest),
refs AS (
  SELECT corp, 'item' AS ref_type, ItemID AS ref_id FROM sales
  UNION ALL SELECT corp, 'customer', CustomerID FROM sales
  UNION ALL SELECT corp, 'item', ItemID FROM expenses
  UNION ALL SELECT corp, 'account', AccID FROM expenses
  UNION ALL SELECT corp, 'vendor', VendorID FROM expenses
)
SELECT r.corp, r.ref_type, r.ref_id, count(*) AS lines
FROM refs r ANTI JOIN dims d ON d.corp = r.corp AND d.ref_type = r.ref_type AND d.ref_id = r.ref_id
WHERE r.ref_id IS NOT NULL GROUP BY ALL"""

_CATTLE = _BOTH + """,
tx AS (
  SELECT corp, TransactionID, Class, location, TxnDate, Line_Amount,
         strftime(TxnDate, '%Y-%m') AS ym,
         CASE lower(regexp_extract(Class, '(?i)\\b(feedlot|cow/calf)\\b', 1))
              WHEN 'feedlot' THEN 'Feedlot' WHEN 'cow/calf' THEN 'Cow/Calf' END AS label
  FROM (SELECT corp, TransactionID, Class, location, TxnDate, Line_Amount FROM sales
        UNION ALL SELECT corp, TransactionID, Class, location, TxnDate, Line_Amount FROM expenses)
),
head AS (
  SELECT location, year_month_key, operation_mode, coalesce(sum(head_count), 0)::BIGINT AS head
  FROM herd_counts GROUP BY ALL
),
shares AS (
  SELECT * FROM (SELECT *, sum(head) OVER (PARTITION BY location, year_month_key) AS total FROM head)
  WHERE total > 0
),
elig AS (
  SELECT * FROM tx WHERE label IS NULL AND TxnDate IS NOT NULL
    AND EXISTS (SELECT 1 FROM shares s WHERE s.location = tx.location AND s.year_month_key = tx.ym)
),
splits AS (
  SELECT e.corp, e.TransactionID, s.operation_mode, e.location, e.ym, e.Line_Amount, s.head,
         round(e.Line_Amount * s.head / s.total, 2) AS share_amt,
         row_number() OVER (PARTITION BY e.corp, e.TransactionID ORDER BY s.head DESC, s.operation_mode) AS rk
  FROM elig e JOIN shares s ON s.location = e.location AND s.year_month_key = e.ym
),
alloc AS (
  SELECT corp, TransactionID, 'original' AS record_type, label AS operation, location,
         ym AS year_month_key, Line_Amount::DECIMAL(18,2) AS amount, NULL::VARCHAR AS source FROM tx
  UNION ALL
  SELECT corp, TransactionID, 'synthetic_split', operation_mode, location, ym,
         (CASE WHEN rk = 1 THEN share_amt + Line_Amount
                    - sum(share_amt) OVER (PARTITION BY corp, TransactionID) ELSE share_amt END)::DECIMAL(18,2),
         ym || '_cattle_inventory' FROM splits
  UNION ALL
  SELECT corp, TransactionID, 'synthetic_offset', NULL, location, ym, (-Line_Amount)::DECIMAL(18,2),
         ym || '_cattle_inventory' FROM elig
)"""

CATTLE_ALLOCATION = "WITH " + _CATTLE + """
SELECT corp, TransactionID, record_type, operation, location, year_month_key, amount, source FROM alloc"""

OPERATION_PROFIT = "WITH " + _CATTLE + """
SELECT corp,
       (CAST(left(year_month_key, 4) AS INTEGER)
        + CASE WHEN CAST(right(year_month_key, 2) AS INTEGER) >= 11 THEN 1 ELSE 0 END)::INTEGER AS fiscal_year,
       operation,
       coalesce(sum(CASE WHEN left(TransactionID, 1) IN ('I', 'S', 'V') THEN amount ELSE -amount END), 0)
         ::DECIMAL(18,2) AS profit,
       count(*) AS rows
FROM alloc
WHERE year_month_key IS NOT NULL AND location IN (SELECT location FROM herd_counts)
GROUP BY ALL"""

ALLOCATION_COVERAGE = "WITH " + _CATTLE + """,
cov AS (
  SELECT tx.*, EXISTS (SELECT 1 FROM shares s WHERE s.location = tx.location AND s.year_month_key = tx.ym)
           AS has
  FROM tx WHERE TxnDate IS NOT NULL AND location IN (SELECT location FROM herd_counts)
)
SELECT location, ym AS year_month_key, count(*) AS lines,
       count(*) FILTER (WHERE label IS NOT NULL) AS labelled,
       count(*) FILTER (WHERE label IS NULL AND has) AS allocated,
       count(*) FILTER (WHERE label IS NULL AND NOT has) AS unallocated,
       coalesce(sum(Line_Amount) FILTER (WHERE label IS NULL AND NOT has), 0)::DECIMAL(18,2)
         AS unallocated_amount
FROM cov GROUP BY ALL"""

REFERENCE_SQL: dict[str, str] = {
    "incremental_merge": CURRENT_RECORDS,
    "entity_stream_merge": CURRENT_RECORDS,
    "sales_lines": SALES_LINES,
    "expense_lines": EXPENSE_LINES,
    "journal_lines": JOURNAL_LINES,
    "changed_since": CHANGED_SINCE,
    "next_load_marks": NEXT_LOAD_MARKS,
    "extract_window": EXTRACT_WINDOW,
    "late_arrivals": LATE_ARRIVALS,
    "entity_version_audit": ENTITY_VERSION_AUDIT,
    "bronze_land": BRONZE_LAND,
    "load_health": LOAD_HEALTH,
    "account_dim": ACCOUNT_DIM,
    "item_dim": ITEM_DIM,
    "party_dim": PARTY_DIM,
    "class_location_dim": CLASS_LOCATION_DIM,
    "term_dim": TERM_DIM,
    "payment_account_breakdown": PAYMENT_ACCOUNT_BREAKDOWN,
    "closed_year_changes": CLOSED_YEAR_CHANGES,
    "dimension_snapshot": DIMENSION_SNAPSHOT,
    "rule_classify": RULE_CLASSIFY,
    "allocation_shares": ALLOCATION_SHARES,
    "herd_gap_months": HERD_GAP_MONTHS,
    "fx_daily_filled": FX_DAILY_FILLED,
    "company_fiscal_years": COMPANY_FISCAL_YEARS,
    "period_calendar": PERIOD_CALENDAR,
    "period_calendar_grain": PERIOD_CALENDAR_GRAIN,
    "invoice_payment_status": INVOICE_PAYMENT_STATUS,
    "receivables_aging": RECEIVABLES_AGING,
    "contract_map": CONTRACT_MAP,
    "location_group_pnl": LOCATION_GROUP_PNL,
    "commodity_group_pnl": COMMODITY_GROUP_PNL,
    "fx_convert": FX_CONVERT,
    "sales_cad_by_year": SALES_CAD_BY_YEAR,
    "top_customers_by_revenue": TOP_CUSTOMERS_BY_REVENUE,
    "top_vendors_by_spend": TOP_VENDORS_BY_SPEND,
    "linked_txn": LINKED_TXN,
    "linked_txn_first": LINKED_TXN_FIRST,
    "mapping_check": MAPPING_CHECK,
    "reference_integrity": REFERENCE_INTEGRITY,
    "cattle_allocation": CATTLE_ALLOCATION,
    "operation_profit": OPERATION_PROFIT,
    "allocation_coverage": ALLOCATION_COVERAGE,
}
