-- Change of facility pooled precision and recall from the calendar quarter before.
WITH cur_pnr AS (
    SELECT DISTINCT t.*
    FROM pnr_export t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM pnr_export m WHERE m.path = t.path)
),
cons AS (
    SELECT period, hub, path, row_no,
        CASE WHEN regexp_matches(reviewer, '\(([^)]*)\)') THEN trim(regexp_extract(reviewer, '\(([^)]*)\)', 1)) END AS coder_id,
        CASE WHEN trim(facility) = '---' THEN 'Total' ELSE trim(facility) END AS facility,
        CASE WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_ip(_|$)') THEN 'Ip' WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_op(_|$)') THEN 'Op' END AS ip_op,
        CASE WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_dx(_|$)') THEN 'Dx' WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_px(_|$)') THEN 'Px' END AS dx_px,
        coalesce(accepted, 0)::BIGINT AS accepted,
        coalesce(all_suggested, 0)::BIGINT AS all_suggested,
        coalesce(all_coded, 0)::BIGINT AS all_coded,
        coalesce(pct_precision / 100.0, 0.0) AS precision,
        coalesce(pct_recall / 100.0, 0.0) AS recall
    FROM cur_pnr
    WHERE trim(reviewer) IS DISTINCT FROM 'Grand Totals'
),
rates AS (
    SELECT period, facility, hub, ip_op, dx_px,
        sum(accepted)::DOUBLE / NULLIF(sum(all_suggested), 0) AS precision,
        sum(accepted)::DOUBLE / NULLIF(sum(all_coded), 0) AS recall
    FROM cons WHERE facility <> 'Total'
    GROUP BY ALL
)
SELECT c.period, c.facility, c.hub, c.ip_op, c.dx_px, c.precision, p.precision AS prev_precision,
    c.precision - p.precision AS precision_change, c.recall, p.recall AS prev_recall,
    c.recall - p.recall AS recall_change
FROM rates c
LEFT JOIN rates p
    ON p.period = CASE WHEN split_part(c.period, '.', 2) = '1' THEN (split_part(c.period, '.', 1)::INTEGER - 1)::VARCHAR || '.4' ELSE split_part(c.period, '.', 1) || '.' || (split_part(c.period, '.', 2)::INTEGER - 1)::VARCHAR END
    AND c.facility = p.facility AND c.hub IS NOT DISTINCT FROM p.hub
    AND c.ip_op IS NOT DISTINCT FROM p.ip_op AND c.dx_px IS NOT DISTINCT FROM p.dx_px
