-- Transfer rows for every receipt day, route 999 to 221, written for DuckDB
-- in exact integer arithmetic: quantities and factors in millionths.
WITH lines AS (
    SELECT l.doc_entry, l.line_num, l.item_code, h.create_date AS target_date,
           CAST(COALESCE(l.quantity, 0) * 1000000 AS HUGEINT) AS q_m
    FROM receipt_line l
    JOIN receipt_header h ON h.doc_entry = l.doc_entry
    WHERE l.whs_code = '999'
),
packs AS (
    SELECT iu.item_code,
           MAX(CASE WHEN u.uom_code LIKE '%I%' THEN trunc(COALESCE(c.base_qty, 0)) END) AS inner_raw,
           MAX(CASE WHEN u.uom_code LIKE '%Y%' THEN trunc(COALESCE(c.base_qty, 0)) END) AS outer_raw
    FROM item_uom iu
    JOIN uom u ON u.uom_entry = iu.uom_entry
    JOIN uom_conversion c ON c.uom_entry = iu.uom_entry
    WHERE iu.uom_type = 'P'
    GROUP BY iu.item_code
),
profile AS (
    SELECT i.item_code,
           CASE WHEN i.override_pct > 0 THEN i.override_pct ELSE COALESCE(g.markup_pct, 0) END AS factor,
           CAST(CASE WHEN COALESCE(p.inner_raw, 0) > 0 THEN p.inner_raw ELSE 1 END AS BIGINT) AS inner_pack,
           CAST(CASE WHEN COALESCE(p.outer_raw, 0) > 0 THEN p.outer_raw ELSE 1 END AS BIGINT) AS outer_pack
    FROM item i
    JOIN item_group g ON g.group_code = i.group_code
    LEFT JOIN packs p ON p.item_code = i.item_code
),
calc AS (
    SELECT l.*, pr.factor, pr.inner_pack, pr.outer_pack,
           (l.q_m * CAST(pr.factor * 1000000 AS HUGEINT)) // 100000000 AS c_m
    FROM lines l
    JOIN profile pr ON pr.item_code = l.item_code
    WHERE pr.factor > 0
),
rounded AS (
    SELECT *,
           CASE
               WHEN c_m <= 0 THEN 0
               WHEN inner_pack = 1 AND outer_pack > 1
                    AND 10 * ((c_m + 999999) // 1000000) > 7 * outer_pack
                   THEN ((c_m + outer_pack * 1000000 - 1) // (outer_pack * 1000000)) * outer_pack
               ELSE ((c_m + inner_pack * 1000000 - 1) // (inner_pack * 1000000)) * inner_pack
           END AS qty
    FROM calc
)
SELECT target_date, doc_entry, line_num, item_code,
       CAST(qty AS DECIMAL(19, 2)) AS quantity,
       '999' AS from_whs, '221' AS to_whs,
       CAST(CAST(q_m // 10000 AS DECIMAL(19, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(19, 2)) AS received_qty,
       CAST(factor AS DECIMAL(19, 6)) AS factor_used
FROM rounded
WHERE qty > 0
