-- Per period, the ten CC/MCC codes and code x lead-facility pairs of other diagnoses with the most volume.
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
cur_pnr AS (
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
det AS (SELECT * FROM cons WHERE facility <> 'Total'),
coder_tot AS (
    SELECT period, coder_id, sum(all_coded) AS s FROM det GROUP BY period, coder_id
),
lead_ranked AS (
    SELECT d.period, d.coder_id, d.facility, d.hub,
        CASE WHEN t.s <> 0 THEN d.all_coded::DOUBLE / t.s END AS cde_prop
    FROM det d JOIN coder_tot t ON d.period = t.period AND d.coder_id IS NOT DISTINCT FROM t.coder_id
),
lead AS (
    SELECT r.period, r.coder_id, r.facility, r.cde_prop, f.fac, f.grp, f.vol_pctle_2018
    FROM (
        SELECT *, row_number() OVER (PARTITION BY period, coder_id
            ORDER BY cde_prop DESC NULLS LAST, facility ASC NULLS LAST, hub ASC) AS rn
        FROM lead_ranked
    ) r LEFT JOIN facilities f ON r.facility = f.facility
    WHERE r.rn = 1
),
pools AS (
    SELECT period, code, NULL::VARCHAR AS facility, true AS is_cc,
        sum(all_suggested) AS all_suggested, sum(accepted) AS accepted, sum(all_coded) AS all_coded
    FROM coder_code_rows WHERE is_cc GROUP BY period, code
    UNION ALL
    SELECT r.period, r.code, l.facility, false,
        sum(r.all_suggested), sum(r.accepted), sum(r.all_coded)
    FROM coder_code_rows r JOIN lead l ON r.period = l.period AND r.coder_id IS NOT DISTINCT FROM l.coder_id
    WHERE NOT r.is_cc AND r.dx_px = 'Dx' AND l.facility IS NOT NULL
    GROUP BY r.period, r.code, l.facility
)
SELECT p.period, p.list_name, p.rank_no::INTEGER AS rank_no, p.code, p.facility, r.description,
    p.all_suggested::BIGINT AS all_suggested, p.accepted::BIGINT AS accepted, p.all_coded::BIGINT AS all_coded,
    (CASE WHEN (p.all_suggested) <> 0 THEN (CASE WHEN 2 * (((p.accepted)::BIGINT * 10000) % ((p.all_suggested)::BIGINT)) > ((p.all_suggested)::BIGINT) THEN (((p.accepted)::BIGINT * 10000) // ((p.all_suggested)::BIGINT)) + 1 WHEN 2 * (((p.accepted)::BIGINT * 10000) % ((p.all_suggested)::BIGINT)) = ((p.all_suggested)::BIGINT) THEN (((p.accepted)::BIGINT * 10000) // ((p.all_suggested)::BIGINT)) + (((p.accepted)::BIGINT * 10000) // ((p.all_suggested)::BIGINT)) % 2 ELSE (((p.accepted)::BIGINT * 10000) // ((p.all_suggested)::BIGINT)) END) / 100.0 END) AS precision, (CASE WHEN (p.all_coded) <> 0 THEN (CASE WHEN 2 * (((p.accepted)::BIGINT * 10000) % ((p.all_coded)::BIGINT)) > ((p.all_coded)::BIGINT) THEN (((p.accepted)::BIGINT * 10000) // ((p.all_coded)::BIGINT)) + 1 WHEN 2 * (((p.accepted)::BIGINT * 10000) % ((p.all_coded)::BIGINT)) = ((p.all_coded)::BIGINT) THEN (((p.accepted)::BIGINT * 10000) // ((p.all_coded)::BIGINT)) + (((p.accepted)::BIGINT * 10000) // ((p.all_coded)::BIGINT)) % 2 ELSE (((p.accepted)::BIGINT * 10000) // ((p.all_coded)::BIGINT)) END) / 100.0 END) AS recall
FROM (
    SELECT *, row_number() OVER (PARTITION BY period, list_name ORDER BY v DESC NULLS LAST, code ASC NULLS LAST,
        facility ASC NULLS LAST) AS rank_no
    FROM (
        SELECT *, 'ccmcc_suggested' AS list_name, all_suggested AS v FROM pools WHERE is_cc
        UNION ALL SELECT *, 'ccmcc_coded', all_coded FROM pools WHERE is_cc
        UNION ALL SELECT *, 'other_suggested', all_suggested FROM pools WHERE NOT is_cc
        UNION ALL SELECT *, 'other_coded', all_coded FROM pools WHERE NOT is_cc
    )
) p LEFT JOIN code_ref r ON p.code = r.code
WHERE p.rank_no <= 10
