-- Rows and distinct visits per coder and period (exact counts lie within any allowed error).
WITH cur_listing AS (
    SELECT DISTINCT t.*
    FROM code_listing t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM code_listing m WHERE m.path = t.path)
),
filled_listing AS (
    SELECT *, last_value(code_label IGNORE NULLS) OVER (PARTITION BY path ORDER BY row_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS label
    FROM cur_listing
),
sug AS (
    SELECT period, hub, path, row_no, visit_id, CASE WHEN regexp_matches(coder, '\(([^)]*)\)') THEN trim(regexp_extract(coder, '\(([^)]*)\)', 1)) END AS coder_id, pt_type, action,
        CASE trim(split_part(label, ':', 1)) WHEN 'ICD Px' THEN 'Px' WHEN 'HCPCS Px' THEN 'CPT' ELSE trim(split_part(label, ':', 1)) END AS dx_px, CASE WHEN strpos(label, ':') > 0 THEN trim(split_part(substr(label, strpos(label, ':') + 1), '-', 1)) END AS code, disch_date
    FROM filled_listing
    WHERE coalesce(trim(visit_id), '') <> '' AND trim(split_part(label, ':', 1)) IS DISTINCT FROM 'Admit Dx'
)
SELECT period, coder_id, count(*) AS n_rows, count(DISTINCT (hub, visit_id)) AS visits
FROM sug GROUP BY period, coder_id
