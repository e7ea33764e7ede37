-- Printed totals that differ from the sum of the rows they cover, and files without a total row.
WITH pnr AS (
    SELECT DISTINCT t.* FROM pnr_export t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM pnr_export m WHERE m.path = t.path)
),
prod AS (
    SELECT DISTINCT t.* FROM prod_export t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM prod_export m WHERE m.path = t.path)
),
entry AS (
    SELECT DISTINCT t.* FROM entry_cells t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM entry_cells m WHERE m.path = t.path)
),
codes AS (
    SELECT DISTINCT path, period, hub, row_no, code_label, visit_id, total_codes FROM code_listing t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM code_listing m WHERE m.path = t.path)
),
wide AS (  -- the totals and details of the two reports with one column per measure
    SELECT path, period, hub, row_no, trim(reviewer) = 'Grand Totals' AS is_total,
        coalesce(trim(reviewer), '') <> 'Grand Totals' AND coalesce(trim(facility), '') <> '---' AS is_detail,
        unnest(['all_suggested', 'accepted', 'all_coded']) AS measure, unnest([all_suggested, accepted, all_coded]) AS n
    FROM pnr
    UNION ALL
    SELECT path, period, hub, row_no, trim(coder) = 'Total', coalesce(trim(coder), '') <> 'Total',
        unnest(['hold_transactions', 'coding_transactions', 'visits_coded']), unnest([hold_transactions, coding_transactions, visits_coded])
    FROM prod
),
header AS (
    SELECT path, pos, CASE WHEN dup > 1 THEN name || '__' || (dup - 1)::VARCHAR ELSE name END AS measure
    FROM (
        SELECT path, pos, trim(raw) AS name, row_number() OVER (PARTITION BY path, trim(raw) ORDER BY pos) AS dup
        FROM (SELECT path, unnest(cells) AS raw, generate_subscripts(cells, 1) AS pos FROM entry WHERE row_no = 11)
        WHERE pos > 1 AND trim(raw) <> ''
    )
),
methods AS (
    SELECT e.path, period, hub, row_no, trim(cells[1]) = 'Totals' AS is_total,
        coalesce(trim(cells[1]), '') NOT IN ('', 'Totals', 'Total', 'Coder', 'Last Reviewer/Coder', 'Entry Method') AS is_detail,
        measure, CASE WHEN regexp_full_match(trim(cells[pos]), '[+-]?[0-9]+') THEN trim(cells[pos])::BIGINT END AS n
    FROM entry e JOIN header h USING (path) WHERE row_no >= 13
),
measured AS (SELECT * FROM wide UNION ALL SELECT * FROM methods),
sums AS (SELECT path, measure, coalesce(sum(n) FILTER (WHERE is_detail), 0)::BIGINT AS summed FROM measured GROUP BY ALL),
grouped AS (
    SELECT *, max(CASE WHEN code_label IS NOT NULL THEN row_no END) OVER (PARTITION BY path ORDER BY row_no) AS group_row FROM codes
),
files AS (
    SELECT DISTINCT path, period, hub, trim(reviewer) = 'Grand Totals' AS is_total FROM pnr
    UNION ALL SELECT DISTINCT path, period, hub, trim(coder) = 'Total' FROM prod
    UNION ALL SELECT DISTINCT path, period, hub, row_no >= 13 AND trim(cells[1]) = 'Totals' FROM entry
)
SELECT path, period, hub, row_no, measure, n AS printed, summed FROM measured JOIN sums USING (path, measure) WHERE is_total AND n <> summed
UNION ALL
SELECT path, period, hub, NULL, 'no total row', NULL, NULL FROM files GROUP BY ALL HAVING NOT coalesce(bool_or(is_total), false)
UNION ALL
SELECT path, period, hub, group_row, 'total_codes', max(total_codes) FILTER (WHERE code_label IS NOT NULL) AS printed, count(*) FILTER (WHERE trim(visit_id) <> '') AS summed
FROM grouped WHERE group_row IS NOT NULL GROUP BY path, period, hub, group_row HAVING printed <> summed
