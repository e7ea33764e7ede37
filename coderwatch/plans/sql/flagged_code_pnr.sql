-- Coder precision and recall on unspecified and on chronic-condition codes.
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
)
SELECT period, coder_id, flag, sum(all_suggested)::BIGINT AS all_suggested, sum(accepted)::BIGINT AS accepted,
    sum(all_coded)::BIGINT AS all_coded, (sum(accepted))::DOUBLE / NULLIF(sum(all_suggested), 0) AS precision,
    (sum(accepted))::DOUBLE / NULLIF(sum(all_coded), 0) AS recall, count(DISTINCT code) AS codes
FROM (
    SELECT c.*, 'unspecified' AS flag FROM clean c JOIN code_ref r ON c.code = r.code
    WHERE c.entity_kind = 'cdr' AND r.is_unspecified
    UNION ALL
    SELECT c.*, 'chronic' FROM clean c JOIN code_ref r ON c.code = r.code
    WHERE c.entity_kind = 'cdr' AND r.is_chronic
)
GROUP BY period, coder_id, flag
