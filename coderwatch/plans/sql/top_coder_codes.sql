-- Per period, the ten coder x code rows with the most suggested and coded codes, per list.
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
coder_code_rows AS (
    SELECT c.*, r.description, coalesce(r.is_ccmcc, false) AS is_cc
    FROM clean c LEFT JOIN code_ref r ON c.code = r.code
    WHERE c.entity_kind = 'cdr'
),
top_lists AS (
    SELECT *, 'ccmcc_suggested' AS list_name, all_suggested AS v FROM coder_code_rows WHERE is_cc
    UNION ALL SELECT *, 'ccmcc_coded', all_coded FROM coder_code_rows WHERE is_cc
    UNION ALL SELECT *, 'other_suggested', all_suggested FROM coder_code_rows WHERE NOT is_cc AND dx_px = 'Dx'
    UNION ALL SELECT *, 'other_coded', all_coded FROM coder_code_rows WHERE NOT is_cc AND dx_px = 'Dx'
),
top_coder AS (
    SELECT period, list_name, rank_no::INTEGER AS rank_no, coder_id, hub, ip_op, code, description, all_suggested,
        accepted, all_coded, (CASE WHEN (all_suggested) <> 0 THEN (CASE WHEN 2 * (((accepted)::BIGINT * 10000) % ((all_suggested)::BIGINT)) > ((all_suggested)::BIGINT) THEN (((accepted)::BIGINT * 10000) // ((all_suggested)::BIGINT)) + 1 WHEN 2 * (((accepted)::BIGINT * 10000) % ((all_suggested)::BIGINT)) = ((all_suggested)::BIGINT) THEN (((accepted)::BIGINT * 10000) // ((all_suggested)::BIGINT)) + (((accepted)::BIGINT * 10000) // ((all_suggested)::BIGINT)) % 2 ELSE (((accepted)::BIGINT * 10000) // ((all_suggested)::BIGINT)) END) / 100.0 END) AS precision, (CASE WHEN (all_coded) <> 0 THEN (CASE WHEN 2 * (((accepted)::BIGINT * 10000) % ((all_coded)::BIGINT)) > ((all_coded)::BIGINT) THEN (((accepted)::BIGINT * 10000) // ((all_coded)::BIGINT)) + 1 WHEN 2 * (((accepted)::BIGINT * 10000) % ((all_coded)::BIGINT)) = ((all_coded)::BIGINT) THEN (((accepted)::BIGINT * 10000) // ((all_coded)::BIGINT)) + (((accepted)::BIGINT * 10000) // ((all_coded)::BIGINT)) % 2 ELSE (((accepted)::BIGINT * 10000) // ((all_coded)::BIGINT)) END) / 100.0 END) AS recall
    FROM (
        SELECT *, row_number() OVER (PARTITION BY period, list_name ORDER BY v DESC NULLS LAST,
            coder_id ASC NULLS LAST, code ASC NULLS LAST, hub ASC NULLS LAST, ip_op ASC NULLS LAST,
            path ASC NULLS LAST, row_no ASC NULLS LAST) AS rank_no
        FROM top_lists
    ) WHERE rank_no <= 10
)
SELECT * FROM top_coder
