-- Codes of the by-code export and the suggested-code listing missing from the code lookup.
WITH cur_code AS (
    SELECT DISTINCT t.*
    FROM code_pnr_export t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM code_pnr_export m WHERE m.path = t.path)
),
clean AS (
    SELECT period, hub, path, row_no,
        CASE WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_ip(_|$)') THEN 'Ip' WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_op(_|$)') THEN 'Op' END AS ip_op,
        CASE WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_cdr(_|$)') THEN 'cdr' WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_fac(_|$)') THEN 'fac' END AS entity_kind,
        CASE WHEN CASE WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_cdr(_|$)') THEN 'cdr' WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_fac(_|$)') THEN 'fac' END = 'cdr' THEN CASE WHEN regexp_matches(reviewer, '\(([^)]*)\)') THEN trim(regexp_extract(reviewer, '\(([^)]*)\)', 1)) END END AS coder_id,
        CASE WHEN CASE WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_cdr(_|$)') THEN 'cdr' WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_fac(_|$)') THEN 'fac' END = 'fac' THEN trim(facility) END AS facility,
        CASE trim(split_part(code_label, ':', 1)) WHEN 'ICD Px' THEN 'Px' WHEN 'HCPCS Px' THEN 'CPT' ELSE trim(split_part(code_label, ':', 1)) END AS dx_px,
        CASE WHEN strpos(code_label, ':') > 0 THEN trim(split_part(substr(code_label, strpos(code_label, ':') + 1), '-', 1)) END AS code,
        all_suggested::BIGINT AS all_suggested,
        coalesce(accepted, 0)::BIGINT AS accepted,
        coalesce(all_coded, 0)::BIGINT AS all_coded
    FROM cur_code
    WHERE trim(code_label) IS DISTINCT FROM '---' AND all_suggested > 24
        AND trim(split_part(code_label, ':', 1)) IS DISTINCT FROM 'Admit Dx'
),
cur_listing AS (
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
SELECT period, source, dx_px, code, count(*) AS n_rows
FROM (
    SELECT period, 'code_pnr' AS source, dx_px, code FROM clean
    UNION ALL SELECT period, 'code_listing', dx_px, code FROM sug
) s
WHERE NOT EXISTS (SELECT 1 FROM code_ref r WHERE trim(r.code) = s.code)
GROUP BY period, source, dx_px, code
