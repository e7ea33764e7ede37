-- Queries per visit coded per coder and per facility, keeping those without queries.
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
)
SELECT * FROM qrate
