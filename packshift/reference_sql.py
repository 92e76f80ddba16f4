"""Reference SQL for the jobs, written for DuckDB over the same tables.

Each constant states in plain SQL what one job returns, with the tables
registered as views under their own names. Quantities and percentages are
computed in integer millionths (HUGEINT), where ``//`` cuts toward zero, so
the SQL is exact without relying on any engine's decimal scale rules. The
test suite runs every constant and compares it with the Spark job.
"""

from __future__ import annotations

# Day and route of the default daily job.
DAY = "2026-12-30"
SOURCE = "999"
DESTINATION = "221"


def _rule_stages(narrowing: str = "truncate", zero_override: str = "fallback") -> str:
    """Common table expressions: lines, packs, item profile and rounded rows."""
    if narrowing == "truncate":
        pack_narrow = "trunc(COALESCE(c.base_qty, 0))"
        calc = "(l.q_m * CAST(pr.factor * 1000000 AS HUGEINT)) // 100000000"
        received_cents = "q_m // 10000"
    else:
        pack_narrow = "round(COALESCE(c.base_qty, 0))"
        calc = (
            "CASE WHEN l.q_m * CAST(pr.factor * 1000000 AS HUGEINT) >= 0 "
            "THEN (l.q_m * CAST(pr.factor * 1000000 AS HUGEINT) + 50000000) // 100000000 "
            "ELSE -((-(l.q_m * CAST(pr.factor * 1000000 AS HUGEINT)) + 50000000) // 100000000) END"
        )
        received_cents = "CASE WHEN q_m >= 0 THEN (q_m + 5000) // 10000 ELSE -((-q_m + 5000) // 10000) END"
    zero_rule = "WHEN i.override_pct = 0 THEN NULL " if zero_override == "exclude" else ""
    return f"""
WITH lines AS (
    SELECT l.doc_entry, l.line_num, l.item_code, l.whs_code, l.quantity,
           h.create_date, h.canceled, h.doc_status, h.exported_at, h.card_code,
           CAST(COALESCE(l.quantity, 0) * 1000000 AS HUGEINT) AS q_m
    FROM receipt_line l
    JOIN receipt_header h ON h.doc_entry = l.doc_entry
),
packs AS (
    SELECT iu.item_code,
           MAX(CASE WHEN u.uom_code LIKE '%I%' THEN {pack_narrow} END) AS inner_raw,
           MAX(CASE WHEN u.uom_code LIKE '%Y%' THEN {pack_narrow} END) AS outer_raw
    FROM item_uom iu
    JOIN uom u ON u.uom_entry = iu.uom_entry
    JOIN uom_conversion c ON c.uom_entry = iu.uom_entry
    WHERE iu.uom_type = 'P'
    GROUP BY iu.item_code
),
profile AS (
    SELECT i.item_code, i.override_pct,
           COALESCE(g.markup_pct, 0) AS markup_pct,
           CASE {zero_rule}WHEN i.override_pct > 0 THEN i.override_pct ELSE COALESCE(g.markup_pct, 0) END AS factor,
           CAST(CASE WHEN COALESCE(p.inner_raw, 0) > 0 THEN p.inner_raw ELSE 1 END AS BIGINT) AS inner_pack,
           CAST(CASE WHEN COALESCE(p.outer_raw, 0) > 0 THEN p.outer_raw ELSE 1 END AS BIGINT) AS outer_pack
    FROM item i
    JOIN item_group g ON g.group_code = i.group_code
    LEFT JOIN packs p ON p.item_code = i.item_code
),
rules AS (
    SELECT l.*, pr.override_pct, pr.markup_pct, pr.factor, pr.inner_pack, pr.outer_pack,
           {calc} AS c_m
    FROM lines l
    JOIN profile pr ON pr.item_code = l.item_code
    WHERE pr.factor > 0
),
rounded AS (
    SELECT *,
           CASE
               WHEN c_m <= 0 THEN 0
               WHEN inner_pack = 1 AND outer_pack > 1 AND 10 * ((c_m + 999999) // 1000000) > 7 * outer_pack
                   THEN ((c_m + outer_pack * 1000000 - 1) // (outer_pack * 1000000)) * outer_pack
               ELSE ((c_m + inner_pack * 1000000 - 1) // (inner_pack * 1000000)) * inner_pack
           END AS qty,
           CASE
               WHEN c_m <= 0 THEN 'none'
               WHEN inner_pack = 1 AND outer_pack > 1 AND 10 * ((c_m + 999999) // 1000000) > 7 * outer_pack
                   THEN 'outer'
               ELSE 'inner'
           END AS pack_rule,
           CAST(CAST(c_m AS DECIMAL(19, 0)) * CAST(0.000001 AS DECIMAL(7, 6)) AS DECIMAL(19, 6)) AS calc_qty,
           CAST(CAST({received_cents} AS DECIMAL(19, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(19, 2)) AS received_2dp,
           CAST(COALESCE(quantity, 0) AS DECIMAL(19, 6)) AS received_6dp
    FROM rules
),
transfer AS (
    SELECT create_date AS target_date, doc_entry, line_num, item_code,
           CAST(qty AS DECIMAL(19, 2)) AS quantity,
           '{SOURCE}' AS from_whs, '{DESTINATION}' AS to_whs,
           received_2dp AS received_qty,
           CAST(factor AS DECIMAL(19, 6)) AS factor_used,
           override_pct, markup_pct, canceled, doc_status, received_6dp, card_code
    FROM rounded
    WHERE whs_code = '{SOURCE}' AND qty > 0
)
"""


RULE_STAGES = _rule_stages()

_TRANSFER_COLUMNS = "doc_entry, line_num, item_code, quantity, from_whs, to_whs, received_qty, factor_used"

TRANSFER_ROWS_ALL_DATES = RULE_STAGES + f"SELECT target_date, {_TRANSFER_COLUMNS} FROM transfer"

TRANSFER_ROWS = RULE_STAGES + f"SELECT {_TRANSFER_COLUMNS} FROM transfer WHERE target_date = DATE '{DAY}'"

TRANSFER_ROWS_README_RULE = _rule_stages(zero_override="exclude") + f"SELECT target_date, {_TRANSFER_COLUMNS} FROM transfer"

TRANSFER_ROWS_HALF_UP = _rule_stages(narrowing="half_up") + f"SELECT target_date, {_TRANSFER_COLUMNS} FROM transfer"

# Settings of each receipt day: the last change before its end, else the first ever.
_SETTINGS_THEN = """
SELECT DISTINCT ON (c.{key}, d.create_date) c.*, d.create_date
FROM {table} c, (SELECT DISTINCT create_date, timezone('Europe/Oslo', CAST(create_date + 1 AS TIMESTAMP)) AS day_end FROM receipt_header) d
ORDER BY c.{key}, d.create_date, c.changed_at >= d.day_end,
         CASE WHEN c.changed_at < d.day_end THEN -epoch_us(c.changed_at) ELSE epoch_us(c.changed_at) END, c.change_id DESC
"""

TRANSFER_ROWS_AT_OLD_PERCENTAGES = (
    TRANSFER_ROWS_ALL_DATES.replace(
        "WITH lines AS",
        f"WITH item_then AS ({_SETTINGS_THEN.format(key='item_code', table='item_change')}), "
        f"group_then AS ({_SETTINGS_THEN.format(key='group_code', table='group_change')}), lines AS",
    )
    .replace("SELECT i.item_code, i.override_pct", "SELECT i.item_code, i.create_date, i.override_pct")
    .replace("FROM item i", "FROM (SELECT * FROM item_then WHERE change_type <> 'D') i")
    .replace("JOIN item_group g ON", "JOIN group_then g ON g.create_date = i.create_date AND")
    .replace("JOIN profile pr ON", "JOIN profile pr ON pr.create_date = l.create_date AND")
)

LATE_RECEIPT_REQUESTS = RULE_STAGES + """
, stamps AS (
    SELECT target_date, from_whs, to_whs, MAX(written_at) AS stamped_at FROM sync_state GROUP BY ALL
)
SELECT s.target_date, s.from_whs, s.to_whs,
       ROW_NUMBER() OVER (PARTITION BY s.target_date, s.from_whs, s.to_whs
                          ORDER BY upper(r.item_code), r.doc_entry, r.line_num, r.item_code, r.qty) - 1 AS "LineNum",
       r.item_code AS "ItemCode", CAST(r.qty AS DOUBLE) AS "Quantity",
       s.from_whs AS "FromWarehouseCode", s.to_whs AS "WarehouseCode"
FROM rounded r
JOIN stamps s ON s.target_date = r.create_date AND s.from_whs = r.whs_code
WHERE r.qty > 0 AND r.exported_at > s.stamped_at
"""

CATCH_UP_RUN = RULE_STAGES + f"""
, stamped AS (
    SELECT DISTINCT target_date FROM sync_state WHERE from_whs = '{SOURCE}' AND to_whs = '{DESTINATION}'
), sending AS (
    SELECT target_date, created_at,
           SUM(COALESCE(len(list_filter(lines, lambda x: x.item_code IS NOT NULL)), 0)) AS named
    FROM stored_request
    WHERE from_whs = '{SOURCE}' AND to_whs = '{DESTINATION}'
    GROUP BY ALL
), held AS (
    SELECT target_date, arg_max(named, created_at) AS named FROM sending GROUP BY ALL
), moved AS (
    SELECT target_date, COUNT(*) AS n FROM transfer GROUP BY ALL
), days AS (
    SELECT DISTINCT create_date AS target_date
    FROM receipt_header
    WHERE create_date BETWEEN (SELECT MIN(target_date) FROM stamped) AND DATE '2026-12-31'
)
SELECT d.target_date,
       CASE WHEN s.target_date IS NOT NULL THEN 'done' WHEN h.target_date IS NOT NULL THEN 'recovered'
            WHEN m.n > 0 THEN 'created' ELSE 'empty' END AS action,
       CASE WHEN s.target_date IS NOT NULL THEN 0 WHEN h.target_date IS NOT NULL THEN h.named
            ELSE COALESCE(m.n, 0) END AS line_count
FROM days d
LEFT JOIN stamped s ON s.target_date = d.target_date
LEFT JOIN held h ON h.target_date = d.target_date
LEFT JOIN moved m ON m.target_date = d.target_date
"""

TRANSFER_RECORDS = RULE_STAGES + """
SELECT target_date, item_code AS "ItemCode", CAST(quantity AS DOUBLE) AS "Quantity",
       from_whs AS "FromWarehouseCode", to_whs AS "WarehouseCode",
       CAST(received_qty AS DOUBLE) AS "ReceivedQty", CAST(factor_used AS DOUBLE) AS "FactorUsed"
FROM transfer
"""

SORT_SOURCE_ORDER = RULE_STAGES + """
SELECT target_date,
       CAST(row_number() OVER (PARTITION BY target_date ORDER BY doc_entry, line_num, item_code) - 1 AS BIGINT)
           AS position,
       doc_entry, line_num, item_code, quantity
FROM transfer
"""

SORT_REQUEST_ORDER = RULE_STAGES + """
SELECT target_date,
       CAST(row_number() OVER (PARTITION BY target_date
            ORDER BY upper(COALESCE(to_whs, '')), upper(COALESCE(item_code, '')), doc_entry, line_num, item_code) - 1
            AS BIGINT) AS position,
       doc_entry, line_num, item_code, quantity
FROM transfer
"""

CANCELLED_RECEIPT_TRANSFERS = RULE_STAGES + """
SELECT target_date, doc_entry, line_num, item_code, quantity, canceled, doc_status
FROM transfer
WHERE canceled <> 'N' OR doc_status <> 'C'
"""

ZERO_OVERRIDE_IMPACT = RULE_STAGES + """
SELECT target_date, doc_entry, line_num, item_code, markup_pct, quantity AS quantity_fallback
FROM transfer
WHERE override_pct = 0
"""

OVERALLOCATED_LINES = RULE_STAGES + """
SELECT target_date, doc_entry, line_num, item_code, received_6dp AS received_qty6, quantity,
       CAST(quantity - received_6dp AS DECIMAL(20, 6)) AS excess
FROM transfer
WHERE quantity > received_6dp
"""

OUTER_PACK_PROMOTIONS = RULE_STAGES + f"""
SELECT create_date, doc_entry, line_num, item_code, calc_qty, CAST(outer_pack AS INTEGER) AS outer_pack,
       CAST(qty AS DECIMAL(19, 2)) AS quantity,
       CAST(qty - (c_m + 999999) // 1000000 AS DECIMAL(20, 2)) AS added_units
FROM rounded
WHERE whs_code = '{SOURCE}' AND pack_rule = 'outer'
"""

ITEM_TRANSFER_TOTALS = RULE_STAGES + """
SELECT item_code, COUNT(*) AS line_count, COUNT(DISTINCT target_date) AS days,
       CAST(SUM(quantity) AS DECIMAL(38, 2)) AS total_quantity,
       MIN(target_date) AS first_date, MAX(target_date) AS last_date
FROM transfer
GROUP BY item_code
"""

ALLOCATION_FUNNEL = _rule_stages().replace("    WHERE pr.factor > 0\n", "") + f"""
, received AS (
    SELECT create_date, COUNT(*) AS received FROM lines WHERE whs_code = '{SOURCE}' GROUP BY create_date
), staged AS (
    SELECT create_date,
           COUNT(*) AS joined,
           COUNT(*) FILTER (WHERE NOT COALESCE(factor > 0, false)) AS no_factor,
           COUNT(*) FILTER (WHERE factor > 0 AND qty <= 0) AS no_quantity,
           COUNT(*) FILTER (WHERE factor > 0 AND qty > 0 AND inner_pack = 1 AND outer_pack = 1) AS single_units,
           COUNT(*) FILTER (WHERE factor > 0 AND qty > 0 AND inner_pack = 1 AND outer_pack > 1
                            AND pack_rule = 'inner') AS below_outer,
           COUNT(*) FILTER (WHERE factor > 0 AND qty > 0 AND inner_pack > 1) AS inner_packs,
           COUNT(*) FILTER (WHERE factor > 0 AND qty > 0 AND pack_rule = 'outer') AS outer_packs,
           COUNT(*) FILTER (WHERE factor > 0 AND qty > 0) AS transfer_rows,
           CAST(COALESCE(SUM(qty) FILTER (WHERE factor > 0 AND qty > 0), 0) AS DECIMAL(38, 2)) AS total_quantity
    FROM rounded
    WHERE whs_code = '{SOURCE}'
    GROUP BY create_date
)
SELECT r.create_date, r.received,
       COALESCE(s.joined, 0) AS joined, COALESCE(s.no_factor, 0) AS no_factor,
       COALESCE(s.no_quantity, 0) AS no_quantity, COALESCE(s.single_units, 0) AS single_units,
       COALESCE(s.below_outer, 0) AS below_outer, COALESCE(s.inner_packs, 0) AS inner_packs,
       COALESCE(s.outer_packs, 0) AS outer_packs, COALESCE(s.transfer_rows, 0) AS transfer_rows,
       COALESCE(s.total_quantity, CAST(0 AS DECIMAL(38, 2))) AS total_quantity
FROM received r
LEFT JOIN staged s ON s.create_date = r.create_date
"""

ENRICHED_RECEIPT_LINES = """
SELECT l.doc_entry, l.line_num, l.item_code, h.create_date, l.whs_code,
       CAST(COALESCE(l.quantity, 0) AS DECIMAL(19, 6)) AS received_qty,
       CAST(COALESCE(g.markup_pct, 0) AS DECIMAL(19, 6)) AS markup_pct,
       i.override_pct
FROM receipt_line l
JOIN receipt_header h ON h.doc_entry = l.doc_entry
JOIN item i ON i.item_code = l.item_code
JOIN item_group g ON g.group_code = i.group_code
"""

LINE_FACTORS = RULE_STAGES + """
SELECT doc_entry, line_num, item_code, create_date, whs_code, received_6dp AS received_qty,
       CAST(factor AS DECIMAL(19, 6)) AS factor
FROM rounded
"""

ALLOCATED_QUANTITIES = RULE_STAGES + """
SELECT doc_entry, line_num, item_code, create_date, whs_code, received_6dp AS received_qty,
       CAST(factor AS DECIMAL(19, 6)) AS factor, calc_qty
FROM rounded
"""

ROUNDED_QUANTITIES = RULE_STAGES + """
SELECT doc_entry, line_num, item_code, create_date, whs_code, calc_qty,
       CAST(inner_pack AS INTEGER) AS inner_pack, CAST(outer_pack AS INTEGER) AS outer_pack,
       CAST(qty AS DECIMAL(19, 2)) AS quantity, pack_rule
FROM rounded
"""

EXCLUDED_RECEIPT_LINES = RULE_STAGES + f"""
, flagged AS (
    SELECT l.doc_entry, l.line_num, l.item_code, h.create_date,
           h.doc_entry IS NULL AS no_header,
           i.item_code IS NULL AS no_item,
           g.group_code IS NULL AS no_group,
           pr.factor
    FROM receipt_line l
    LEFT JOIN receipt_header h ON h.doc_entry = l.doc_entry
    LEFT JOIN item i ON i.item_code = l.item_code
    LEFT JOIN item_group g ON g.group_code = i.group_code
    LEFT JOIN profile pr ON pr.item_code = l.item_code
    WHERE l.whs_code = '{SOURCE}'
), kept AS (
    SELECT doc_entry, line_num, item_code, COUNT(*) AS n
    FROM rounded WHERE whs_code = '{SOURCE}' AND qty > 0
    GROUP BY ALL
)
SELECT f.doc_entry, f.line_num, f.item_code, f.create_date,
       CASE WHEN no_header THEN 'no_header' WHEN no_item THEN 'no_item' WHEN no_group THEN 'no_group'
            WHEN NOT COALESCE(factor > 0, false) THEN 'no_factor' ELSE 'no_quantity' END AS reason
FROM flagged f
WHERE NOT EXISTS (
    SELECT 1 FROM kept k
    WHERE k.doc_entry = f.doc_entry AND k.line_num = f.line_num AND k.item_code = f.item_code
)
"""

UOM_PACK_CLASSES = """
SELECT uom_entry, uom_code,
       COALESCE(uom_code LIKE '%I%', false) AS is_inner,
       COALESCE(uom_code LIKE '%Y%', false) AS is_outer
FROM uom
"""

ITEM_PACK_SIZES = RULE_STAGES + """
SELECT i.item_code, CAST(COALESCE(pr.inner_pack, p1.inner_pack, 1) AS INTEGER) AS inner_pack,
       CAST(COALESCE(pr.outer_pack, p1.outer_pack, 1) AS INTEGER) AS outer_pack
FROM item i
LEFT JOIN profile pr ON pr.item_code = i.item_code
LEFT JOIN (
    SELECT item_code,
           CASE WHEN COALESCE(inner_raw, 0) > 0 THEN inner_raw ELSE 1 END AS inner_pack,
           CASE WHEN COALESCE(outer_raw, 0) > 0 THEN outer_raw ELSE 1 END AS outer_pack
    FROM packs
) p1 ON p1.item_code = i.item_code
"""

ITEM_ALLOCATION_PROFILE = RULE_STAGES + """
SELECT i.item_code,
       g.group_code IS NOT NULL AS group_found,
       CAST(CASE WHEN i.override_pct > 0 THEN i.override_pct
                 WHEN g.group_code IS NOT NULL THEN COALESCE(g.markup_pct, 0) END AS DECIMAL(19, 6)) AS factor,
       g.group_code IS NOT NULL
           AND COALESCE(CASE WHEN i.override_pct > 0 THEN i.override_pct ELSE COALESCE(g.markup_pct, 0) END > 0, false)
           AS eligible,
       CAST(CASE WHEN COALESCE(p.inner_raw, 0) > 0 THEN p.inner_raw ELSE 1 END AS INTEGER) AS inner_pack,
       CAST(CASE WHEN COALESCE(p.outer_raw, 0) > 0 THEN p.outer_raw ELSE 1 END AS INTEGER) AS outer_pack
FROM item i
LEFT JOIN item_group g ON g.group_code = i.group_code
LEFT JOIN packs p ON p.item_code = i.item_code
"""

RECEIPT_LINES_ON_DATE = f"""
SELECT l.doc_entry, l.line_num, l.item_code, l.quantity, l.whs_code
FROM receipt_line l
JOIN receipt_header h ON h.doc_entry = l.doc_entry
WHERE l.whs_code = '{SOURCE}' AND h.create_date = DATE '{DAY}'
"""

REPEATED_RECEIPT_LINES = """
SELECT doc_entry, line_num, COUNT(*) AS copies
FROM receipt_line
GROUP BY doc_entry, line_num
HAVING COUNT(*) > 1
"""

UNKNOWN_ITEM_CODES = """
WITH unknown AS (
    SELECT item_code, COUNT(*) AS lines
    FROM receipt_line l
    WHERE NOT EXISTS (SELECT 1 FROM item i WHERE i.item_code = l.item_code)
    GROUP BY item_code
), keyed AS (
    SELECT upper(regexp_replace(item_code, '^\\s+|\\s+$', '', 'g')) AS match_key,
           COUNT(*) AS matches, MIN(item_code) AS candidate
    FROM item GROUP BY 1
)
SELECT u.item_code, u.lines, CASE WHEN k.matches = 1 THEN k.candidate END AS likely_item
FROM unknown u
LEFT JOIN keyed k ON k.match_key = upper(regexp_replace(u.item_code, '^\\s+|\\s+$', '', 'g'))
"""

ITEMS_WITHOUT_GROUP = """
SELECT i.item_code, i.group_code, i.override_pct,
       (SELECT COUNT(*) FROM receipt_line l WHERE l.item_code = i.item_code) AS lines
FROM item i
WHERE NOT EXISTS (SELECT 1 FROM item_group g WHERE g.group_code = i.group_code)
"""

UOM_CONVERSION_CONFLICTS = """
SELECT c.uom_entry, u.uom_code,
       COUNT(DISTINCT COALESCE(c.base_qty, 0)) AS sizes,
       MIN(COALESCE(c.base_qty, 0)) AS smallest,
       MAX(COALESCE(c.base_qty, 0)) AS largest
FROM uom_conversion c
LEFT JOIN uom u ON u.uom_entry = c.uom_entry
GROUP BY c.uom_entry, u.uom_code
HAVING COUNT(DISTINCT COALESCE(c.base_qty, 0)) >= 2
"""

_LINE_FLAGS = """
WITH flagged AS (
    SELECT l.*,
           h.doc_entry IS NULL AS no_header,
           i.item_code IS NULL AS no_item,
           i.item_code IS NOT NULL AND g.group_code IS NULL AS no_group,
           l.quantity IS NULL AS null_quantity,
           COALESCE(l.quantity <= 0, false) AS non_positive_quantity
    FROM receipt_line l
    LEFT JOIN receipt_header h ON h.doc_entry = l.doc_entry
    LEFT JOIN item i ON i.item_code = l.item_code
    LEFT JOIN item_group g ON g.group_code = i.group_code
)
"""

VALIDATE_RECEIPT_LINES = _LINE_FLAGS + """
SELECT doc_entry, line_num, item_code, whs_code, quantity,
       CASE WHEN no_header THEN 'no_header' WHEN no_item THEN 'no_item' WHEN no_group THEN 'no_group'
            WHEN null_quantity THEN 'null_quantity' ELSE 'non_positive_quantity' END AS reason
FROM flagged
WHERE no_header OR no_item OR no_group OR null_quantity OR non_positive_quantity
"""

RECEIPT_LINE_ISSUES = _LINE_FLAGS + """
SELECT 'no_header' AS issue, COUNT(*) FILTER (WHERE no_header) AS rows FROM flagged
UNION ALL SELECT 'no_item', COUNT(*) FILTER (WHERE no_item) FROM flagged
UNION ALL SELECT 'no_group', COUNT(*) FILTER (WHERE no_group) FROM flagged
UNION ALL SELECT 'null_quantity', COUNT(*) FILTER (WHERE null_quantity) FROM flagged
UNION ALL SELECT 'non_positive_quantity', COUNT(*) FILTER (WHERE non_positive_quantity) FROM flagged
UNION ALL SELECT 'repeated_row', (SELECT COUNT(*) FROM receipt_line) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM receipt_line))
UNION ALL SELECT 'code_whitespace', COUNT(*) FILTER (
    WHERE regexp_matches(item_code, '^\\s|\\s$') OR regexp_matches(whs_code, '^\\s|\\s$')) FROM flagged
UNION ALL SELECT 'lower_case_code', COUNT(*) FILTER (WHERE item_code <> upper(item_code)) FROM flagged
"""

SOURCE_TABLE_LOAD = """
SELECT 'receipt_header' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE doc_entry IS NULL) AS null_keys
FROM receipt_header
UNION ALL SELECT 'receipt_line', COUNT(*), COUNT(*) FILTER (WHERE doc_entry IS NULL) FROM receipt_line
UNION ALL SELECT 'item', COUNT(*), COUNT(*) FILTER (WHERE item_code IS NULL) FROM item
UNION ALL SELECT 'item_group', COUNT(*), COUNT(*) FILTER (WHERE group_code IS NULL) FROM item_group
UNION ALL SELECT 'item_uom', COUNT(*), COUNT(*) FILTER (WHERE item_code IS NULL) FROM item_uom
UNION ALL SELECT 'uom', COUNT(*), COUNT(*) FILTER (WHERE uom_entry IS NULL) FROM uom
UNION ALL SELECT 'uom_conversion', COUNT(*), COUNT(*) FILTER (WHERE ugp_entry IS NULL) FROM uom_conversion
"""

DAILY_TRANSFER_SUMMARY = RULE_STAGES + """
SELECT target_date, COUNT(DISTINCT doc_entry) AS receipts, COUNT(*) AS lines, COUNT(DISTINCT item_code) AS items,
       CAST(SUM(received_qty) AS DECIMAL(38, 2)) AS received_units,
       CAST(SUM(quantity) AS DECIMAL(38, 2)) AS transfer_units
FROM transfer
GROUP BY target_date
"""

SUPPLIER_TRANSFER_SHARE = RULE_STAGES + f"""
, received AS (
    SELECT card_code, COUNT(*) AS received_lines,
           CAST(SUM(CAST(COALESCE(quantity, 0) AS DECIMAL(19, 6))) AS DECIMAL(38, 6)) AS received_units
    FROM lines l
    WHERE whs_code = '{SOURCE}'
    GROUP BY card_code
), sent AS (
    SELECT card_code, COUNT(*) AS transfer_lines, SUM(quantity) AS transfer_units FROM transfer GROUP BY card_code
)
SELECT r.card_code, r.received_lines, COALESCE(s.transfer_lines, 0) AS transfer_lines, r.received_units,
       CAST(COALESCE(s.transfer_units, 0) AS DECIMAL(38, 2)) AS transfer_units
FROM received r
LEFT JOIN sent s ON s.card_code IS NOT DISTINCT FROM r.card_code
"""

TRANSFER_ROWS_BY_ROUTE_DAY = RULE_STAGES + """
SELECT r.create_date AS target_date, r.doc_entry, r.line_num, r.item_code, CAST(r.qty AS DECIMAL(19, 2)) AS quantity,
       t.from_whs, t.to_whs, r.received_2dp AS received_qty, CAST(r.factor AS DECIMAL(19, 6)) AS factor_used
FROM rounded r
JOIN (SELECT DISTINCT from_whs, to_whs FROM transfer_runs) t ON t.from_whs = r.whs_code
WHERE r.qty > 0
"""

SENT_REQUEST_AUDIT = """
WITH sending AS (
    SELECT target_date, from_whs, to_whs, created_at,
           SUM(COALESCE(list_sum(list_transform(lines, lambda x: x.quantity)), 0)) AS asked
    FROM stored_request
    GROUP BY ALL
), sent AS (
    SELECT target_date, from_whs, to_whs, COUNT(*) AS sendings, SUM(asked) - arg_min(asked, created_at) AS repeated
    FROM sending
    GROUP BY ALL
), stamped AS (
    SELECT target_date, from_whs, to_whs, COUNT(*) AS stamps, MAX(line_count) AS line_count FROM sync_state GROUP BY ALL
)
SELECT target_date, from_whs, to_whs, COALESCE(sendings, 0) AS sendings, COALESCE(stamps, 0) AS stamps,
       CASE WHEN sendings > 1 THEN 'sent_twice' WHEN sendings = 1 AND stamps IS NULL THEN 'unstamped'
            WHEN sendings = 1 THEN 'ok' WHEN line_count > 0 THEN 'missing' ELSE 'empty' END AS finding,
       COALESCE(repeated, 0) AS repeat_quantity
FROM sent
FULL JOIN stamped USING (target_date, from_whs, to_whs)
"""

SOURCE_SHORTAGES = """
WITH asked AS (
    SELECT request_id, target_date, from_whs, unnest(lines) AS line FROM stored_request
), requested AS (
    SELECT target_date, from_whs, line.item_code AS item_code, COUNT(DISTINCT request_id) AS requests,
           SUM(COALESCE(line.quantity, 0)) AS requested_quantity
    FROM asked
    WHERE line.item_code IS NOT NULL
    GROUP BY ALL
), once AS (
    SELECT DISTINCT ON (doc_entry, line_num) * FROM receipt_line
), received AS (
    SELECT h.create_date, l.whs_code, l.item_code, SUM(COALESCE(l.quantity, 0)) AS quantity
    FROM once l
    JOIN receipt_header h ON h.doc_entry = l.doc_entry
    GROUP BY ALL
)
SELECT q.target_date, q.from_whs, q.item_code, q.requests, COALESCE(r.quantity, 0) AS received_quantity,
       q.requested_quantity, q.requested_quantity - COALESCE(r.quantity, 0) AS shortage
FROM requested q
LEFT JOIN received r ON r.create_date = q.target_date AND r.whs_code = q.from_whs AND r.item_code = q.item_code
WHERE q.requested_quantity > COALESCE(r.quantity, 0)
"""

REQUEST_LINE_CHANGES = RULE_STAGES + """
, last AS (
    SELECT target_date, from_whs, to_whs, MAX(created_at) AS created_at FROM stored_request GROUP BY ALL
), unnested AS (
    SELECT s.target_date, s.from_whs, s.to_whs, unnest(s.lines) AS line
    FROM stored_request s
    JOIN last USING (target_date, from_whs, to_whs, created_at)
), stored AS (
    SELECT target_date, from_whs, to_whs, line.item_code AS item_code, COUNT(*) AS n,
           SUM(COALESCE(line.quantity, 0)) AS units,
           list_sort(list(CAST(COALESCE(line.quantity, 0) AS DECIMAL(25, 6)))) AS quantities
    FROM unnested
    WHERE line.item_code IS NOT NULL
    GROUP BY ALL
), present AS (
    SELECT t.target_date, t.from_whs, t.to_whs, r.item_code, COUNT(*) AS n, SUM(r.qty) AS units,
           list_sort(list(CAST(r.qty AS DECIMAL(25, 6)))) AS quantities
    FROM rounded r
    JOIN last t ON t.target_date = r.create_date AND t.from_whs = r.whs_code
    WHERE r.qty > 0
    GROUP BY ALL
)
SELECT target_date, from_whs, to_whs, item_code, COALESCE(s.n, 0) AS stored_lines, COALESCE(p.n, 0) AS current_lines,
       COALESCE(s.units, 0) AS stored_quantity, COALESCE(p.units, 0) AS current_quantity
FROM stored s
FULL JOIN present p USING (target_date, from_whs, to_whs, item_code)
WHERE s.quantities IS DISTINCT FROM p.quantities
"""

OUTSIZED_RECEIPT_QUANTITIES = RULE_STAGES + """
, once AS (
    SELECT DISTINCT ON (doc_entry, line_num) item_code, quantity FROM receipt_line
), usual AS (
    SELECT item_code, quantile_disc(quantity, 0.5) AS usual_quantity FROM once WHERE quantity > 0 GROUP BY item_code
)
SELECT t.target_date, t.doc_entry, t.line_num, t.item_code, t.received_6dp AS received_qty6, u.usual_quantity, t.quantity
FROM transfer t
JOIN usual u ON u.item_code = t.item_code
WHERE t.received_6dp > 20 * u.usual_quantity
"""

# Job name -> reference SQL, for the jobs whose result SQL states exactly.
BY_JOB = {
    "transfer_rows": TRANSFER_ROWS,
    "transfer_rows_all_dates": TRANSFER_ROWS_ALL_DATES,
    "transfer_rows_readme_rule": TRANSFER_ROWS_README_RULE,
    "transfer_rows_half_up": TRANSFER_ROWS_HALF_UP,
    "transfer_rows_at_old_percentages": TRANSFER_ROWS_AT_OLD_PERCENTAGES,
    "late_receipt_requests": LATE_RECEIPT_REQUESTS,
    "catch_up_run": CATCH_UP_RUN,
    "transfer_records": TRANSFER_RECORDS,
    "sort_source_order": SORT_SOURCE_ORDER,
    "sort_request_order": SORT_REQUEST_ORDER,
    "cancelled_receipt_transfers": CANCELLED_RECEIPT_TRANSFERS,
    "zero_override_impact": ZERO_OVERRIDE_IMPACT,
    "overallocated_lines": OVERALLOCATED_LINES,
    "outer_pack_promotions": OUTER_PACK_PROMOTIONS,
    "item_transfer_totals": ITEM_TRANSFER_TOTALS,
    "allocation_funnel": ALLOCATION_FUNNEL,
    "enriched_receipt_lines": ENRICHED_RECEIPT_LINES,
    "line_factors": LINE_FACTORS,
    "allocated_quantities": ALLOCATED_QUANTITIES,
    "rounded_quantities": ROUNDED_QUANTITIES,
    "excluded_receipt_lines": EXCLUDED_RECEIPT_LINES,
    "uom_pack_classes": UOM_PACK_CLASSES,
    "item_pack_sizes": ITEM_PACK_SIZES,
    "item_allocation_profile": ITEM_ALLOCATION_PROFILE,
    "receipt_lines_on_date": RECEIPT_LINES_ON_DATE,
    "repeated_receipt_lines": REPEATED_RECEIPT_LINES,
    "unknown_item_codes": UNKNOWN_ITEM_CODES,
    "items_without_group": ITEMS_WITHOUT_GROUP,
    "uom_conversion_conflicts": UOM_CONVERSION_CONFLICTS,
    "validate_receipt_lines": VALIDATE_RECEIPT_LINES,
    "receipt_line_issues": RECEIPT_LINE_ISSUES,
    "source_table_load": SOURCE_TABLE_LOAD,
    "daily_transfer_summary": DAILY_TRANSFER_SUMMARY,
    "supplier_transfer_share": SUPPLIER_TRANSFER_SHARE,
    "transfer_rows_by_route_day": TRANSFER_ROWS_BY_ROUTE_DAY,
    "sent_request_audit": SENT_REQUEST_AUDIT,
    "source_shortages": SOURCE_SHORTAGES,
    "request_line_changes": REQUEST_LINE_CHANGES,
    "outsized_receipt_quantities": OUTSIZED_RECEIPT_QUANTITIES,
}
