-- Per coder and period, the coder's volume in every report.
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
cdr_pnr AS (
    SELECT g.*, l.facility AS lead_facility
    FROM (
        SELECT period, coder_id, ip_op, dx_px,
            sum(accepted)::BIGINT AS accepted, sum(all_suggested)::BIGINT AS all_suggested,
            sum(all_coded)::BIGINT AS all_coded,
            (sum(accepted))::DOUBLE / NULLIF(sum(all_suggested), 0) AS precision,
            (sum(accepted))::DOUBLE / NULLIF(sum(all_coded), 0) AS recall
        FROM det GROUP BY period, coder_id, ip_op, dx_px
    ) g LEFT JOIN lead l ON g.period = l.period AND g.coder_id IS NOT DISTINCT FROM l.coder_id
),
cur_prod AS (
    SELECT DISTINCT t.*
    FROM prod_export t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM prod_export m WHERE m.path = t.path)
),
prod AS (
    SELECT period, hub, path, row_no, CASE WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_ip(_|$)') THEN 'Ip' WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_op(_|$)') THEN 'Op' END AS ip_op, CASE WHEN regexp_matches(coder, '\(([^)]*)\)') THEN trim(regexp_extract(coder, '\(([^)]*)\)', 1)) END AS coder_id, visits_coded, total_minutes, minutes_per_visit
    FROM cur_prod
),
cur_visit AS (
    SELECT DISTINCT t.*
    FROM visit_export t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM visit_export m WHERE m.path = t.path)
),
filled_visits AS (
    SELECT *,
        last_value(coder IGNORE NULLS) OVER (PARTITION BY path ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f_coder,
        last_value(financial_class IGNORE NULLS) OVER (PARTITION BY path ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f_fc
    FROM cur_visit
),
vlist AS (
    SELECT v.period, v.hub, v.path, v.row_no, v.visit_id, CASE WHEN regexp_matches(v.f_coder, '\(([^)]*)\)') THEN trim(regexp_extract(v.f_coder, '\(([^)]*)\)', 1)) END AS coder_id, v.f_fc AS financial_class,
        CASE trim(split_part(v.pt_type, '/', 1)) WHEN 'I' THEN 'Ip' WHEN 'O' THEN 'Op' END AS ip_op,
        CASE WHEN strpos(v.pt_type, '/') > 0 THEN substr(v.pt_type, strpos(v.pt_type, '/') + 1) END AS ptype,
        f.facility, f.fac, v.disch_disposition,
        trim(split_part(v.prin_dx, '-', 1)) AS dx, trim(split_part(v.prin_proc, '-', 1)) AS px,
        v.los, v.disch_date, v.drg, v.soi_rom, v.wgt, v.alos, v.glos, v.drg_1, v.soi_rom_1, v.wgt_1, v.alos_1, v.glos_1
    FROM filled_visits v LEFT JOIN facilities f ON v.hub = f.hub AND substr(v.visit_id, 1, 3) = f.fac
    WHERE coalesce(trim(v.visit_id), '') <> ''
),
cur_query AS (
    SELECT DISTINCT t.*
    FROM query_export t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM query_export m WHERE m.path = t.path)
),
qlist AS (
    SELECT q.period, q.hub, q.path, q.row_no, CASE WHEN regexp_matches(q.query_author_1, '\(([^)]*)\)') THEN trim(regexp_extract(q.query_author_1, '\(([^)]*)\)', 1)) END AS coder_id, q.visit_id,
        trim(q.facility_1) AS facility, f.fac, f.grp, f.vol_pctle_2018,
        trim(split_part(q.queried_provider, '(', 1)) AS queried_provider,
        CASE WHEN strpos(q.queried_provider, '(') > 0 THEN trim(regexp_extract(q.queried_provider, '\(([^)]*)', 1)) END AS queried_md_id,
        trim(split_part(q.responding_provider, '(', 1)) AS responding_provider,
        CASE WHEN strpos(q.responding_provider, '(') > 0 THEN trim(regexp_extract(q.responding_provider, '\(([^)]*)', 1)) END AS resp_md_id,
        q.provider_response, q.soi_rom, q.soi_rom_1
    FROM cur_query q LEFT JOIN facilities f ON trim(q.facility_1) = f.facility
    WHERE coalesce(trim(q.visit_id), '') <> '' AND trim(q.provider_response) IS NOT NULL
        AND trim(q.provider_response) <> '' AND trim(q.provider_response) <> 'Withdrawn/Not Applicable'
),
cdr_qry AS (
    SELECT period, coder_id, qry_n,
        qry_n::DOUBLE / sum(qry_n) OVER (PARTITION BY period) AS qry_prptn,
        qry_n - avg(qry_n) OVER (PARTITION BY period) AS qry_dstn_mean
    FROM (SELECT period, coder_id, count(*) AS qry_n FROM qlist GROUP BY period, coder_id)
),
cur_hac AS (
    SELECT DISTINCT t.*
    FROM hac_export t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM hac_export m WHERE m.path = t.path)
),
hac_rows AS (
    SELECT period, coder_id,
        CASE WHEN count(*) FILTER (WHERE status = '1') > 0 THEN sum(v) FILTER (WHERE status = '1') ELSE 0 END AS s1,
        CASE WHEN count(*) FILTER (WHERE status = '2') > 0 THEN sum(v) FILTER (WHERE status = '2') ELSE 0 END AS s2
    FROM (
        SELECT period, CASE WHEN regexp_matches(coder, '\(([^)]*)\)') THEN trim(regexp_extract(coder, '\(([^)]*)\)', 1)) END AS coder_id, regexp_extract(trim(hac_status), '^([0-9])', 1) AS status,
            CASE WHEN count(total_visits) = count(*) THEN sum(total_visits) END AS v
        FROM cur_hac WHERE trim(hac_status) IS DISTINCT FROM '---' GROUP BY ALL
    ) GROUP BY period, coder_id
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
SELECT period, coder_id,
    coalesce(sum(suggested), 0)::BIGINT AS suggested, coalesce(sum(coded), 0)::BIGINT AS coded,
    coalesce(sum(visits_coded), 0)::BIGINT AS visits_coded, coalesce(sum(listing_visits), 0)::BIGINT AS listing_visits,
    coalesce(sum(queries), 0)::BIGINT AS queries, coalesce(sum(hac_visits), 0)::BIGINT AS hac_visits,
    coalesce(sum(suggested_rows), 0)::BIGINT AS suggested_rows
FROM (
    SELECT period, coder_id, sum(all_suggested) AS suggested, sum(all_coded) AS coded, NULL AS visits_coded,
        NULL AS listing_visits, NULL AS queries, NULL AS hac_visits, NULL AS suggested_rows FROM cdr_pnr GROUP BY ALL
    UNION ALL SELECT period, coder_id, NULL, NULL, sum(visits_coded), NULL, NULL, NULL, NULL FROM prod GROUP BY ALL
    UNION ALL SELECT period, coder_id, NULL, NULL, NULL, count(DISTINCT (hub, visit_id)), NULL, NULL, NULL FROM vlist GROUP BY ALL
    UNION ALL SELECT period, coder_id, NULL, NULL, NULL, NULL, qry_n, NULL, NULL FROM cdr_qry
    UNION ALL SELECT period, coder_id, NULL, NULL, NULL, NULL, NULL, s1 + s2, NULL FROM hac_rows
    UNION ALL SELECT period, coder_id, NULL, NULL, NULL, NULL, NULL, NULL, count(*) FROM sug GROUP BY ALL
) WHERE coder_id IS NOT NULL
GROUP BY period, coder_id
