-- Pearson correlation across coders of query rate with severity and precision, and of queries with visits.
WITH cur_visit AS (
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
fac_qry AS (
    SELECT period, facility, fac, grp, qry_n,
        qry_n::DOUBLE / sum(qry_n) OVER (PARTITION BY period) AS qry_prptn,
        qry_n - avg(qry_n) OVER (PARTITION BY period) AS qry_dstn_mean
    FROM (SELECT period, facility, fac, grp, count(*) AS qry_n FROM qlist GROUP BY period, facility, fac, grp)
),
qrate AS (
    SELECT period, level, entity, visits, queries, queries::DOUBLE / NULLIF(visits, 0) AS query_rate FROM (
        SELECT v.period, 'coder' AS level, v.coder_id AS entity, v.visits, coalesce(q.qry_n, 0)::BIGINT AS queries
        FROM (SELECT period, coder_id, count(DISTINCT (hub, visit_id)) AS visits FROM vlist GROUP BY period, coder_id) v
        LEFT JOIN cdr_qry q ON v.period = q.period AND v.coder_id IS NOT DISTINCT FROM q.coder_id
        UNION ALL
        SELECT v.period, 'facility', v.facility, v.visits, coalesce(q.n, 0)::BIGINT
        FROM (SELECT period, facility, count(DISTINCT (hub, visit_id)) AS visits FROM vlist GROUP BY period, facility) v
        LEFT JOIN (SELECT period, facility, sum(qry_n) AS n FROM fac_qry GROUP BY period, facility) q
            ON v.period = q.period AND v.facility IS NOT DISTINCT FROM q.facility
    )
),
raw_slots AS (
    SELECT period, hub, visit_id, drg_1 AS label, soi_rom_1 AS soi_rom, coalesce(wgt_1, 0.0) AS wgt,
        coalesce(alos_1, 0.0) AS alos, coalesce(glos_1, 0.0) AS glos FROM vlist
    UNION ALL
    SELECT period, hub, visit_id, drg, soi_rom, wgt, alos, glos FROM vlist WHERE drg IS NOT NULL
),
slots AS (
    SELECT DISTINCT period, hub, visit_id, trim(split_part(split_part(label, '(', 1), '-', 1)) AS drg, CASE WHEN strpos(label, '(') > 0 THEN trim(regexp_extract(label, '\(([^)]*)', 1)) END AS grouper_text,
        CASE WHEN strpos(CASE WHEN strpos(label, '(') > 0 THEN trim(regexp_extract(label, '\(([^)]*)', 1)) END, 'APR') > 0 OR strpos(CASE WHEN strpos(label, '(') > 0 THEN trim(regexp_extract(label, '\(([^)]*)', 1)) END, 'ECMO') > 0 THEN 'APRDRG' WHEN strpos(CASE WHEN strpos(label, '(') > 0 THEN trim(regexp_extract(label, '\(([^)]*)', 1)) END, 'Medicare') > 0 OR strpos(CASE WHEN strpos(label, '(') > 0 THEN trim(regexp_extract(label, '\(([^)]*)', 1)) END, 'MS') > 0 OR strpos(lower(CASE WHEN strpos(label, '(') > 0 THEN trim(regexp_extract(label, '\(([^)]*)', 1)) END), 'tri') > 0 THEN 'MSDRG' ELSE CASE WHEN strpos(label, '(') > 0 THEN trim(regexp_extract(label, '\(([^)]*)', 1)) END END AS grouper, soi_rom, wgt, alos, glos
    FROM raw_slots
),
apr AS (
    SELECT a.*, w.mdc, w.med_proc, w.war
    FROM (
        SELECT period, hub, visit_id, CASE WHEN regexp_matches(trim(drg), '^[+-]?[0-9]+$') THEN trim(drg)::INTEGER END AS aprdrg,
            CASE WHEN regexp_matches(trim(split_part(soi_rom, '/', 1)), '^[+-]?[0-9]+$') THEN trim(split_part(soi_rom, '/', 1))::INTEGER END AS soi,
            CASE WHEN strpos(soi_rom, '/') > 0 THEN CASE WHEN regexp_matches(trim(substr(soi_rom, strpos(soi_rom, '/') + 1)), '^[+-]?[0-9]+$') THEN trim(substr(soi_rom, strpos(soi_rom, '/') + 1))::INTEGER END END AS rom,
            wgt AS apr_rw, alos AS apr_los, glos AS apr_glos
        FROM slots WHERE grouper = 'APRDRG'
    ) a LEFT JOIN apr_weights w ON a.aprdrg = w.aprdrg AND a.soi = w.soi
),
elig AS (
    SELECT coalesce(a.period, v.period) AS period, a.hub, a.visit_id, v.coder_id, v.facility, a.aprdrg, a.soi, a.rom,
        a.soi + a.rom AS soirom, a.mdc, a.med_proc, a.war
    FROM apr a LEFT JOIN vlist v ON a.period = v.period AND a.hub = v.hub AND a.visit_id = v.visit_id
    WHERE (a.mdc IS NULL OR a.mdc NOT IN ('14', '15')) AND a.med_proc IS NOT NULL AND a.med_proc <> 'NA'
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
)
SELECT period, pair, count(*) AS n,
    CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r
FROM (
    SELECT c.period, p.pair, p.x, p.y
    FROM (
        SELECT q.period, q.entity AS coder_id, q.query_rate, q.queries::DOUBLE AS queries, q.visits::DOUBLE AS visits, s.severity, c.precision
        FROM (SELECT * FROM qrate WHERE level = 'coder') q
        LEFT JOIN (SELECT period, coder_id, CASE WHEN count(soirom) = count(*) THEN avg(soirom) END AS severity FROM elig GROUP BY ALL) s
            ON q.period = s.period AND q.entity IS NOT DISTINCT FROM s.coder_id
        LEFT JOIN (SELECT * FROM cdr_pnr WHERE ip_op = 'Ip' AND dx_px = 'Dx') c
            ON q.period = c.period AND q.entity IS NOT DISTINCT FROM c.coder_id
    ) c,
    LATERAL (VALUES ('query_rate~severity', c.query_rate, c.severity), ('query_rate~precision', c.query_rate, c.precision),
                    ('queries~visits', c.queries, c.visits)) p(pair, x, y)
    WHERE p.x IS NOT NULL AND p.y IS NOT NULL
)
GROUP BY period, pair
