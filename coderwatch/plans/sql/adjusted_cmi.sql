-- Coder case-mix index with and without obstetric and newborn visits.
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
)
SELECT a.period, v.coder_id, count(*) AS visits_all, avg(a.apr_rw) AS cmi_all,
    count(*) FILTER (WHERE ok) AS visits_adjusted, avg(a.apr_rw) FILTER (WHERE ok) AS cmi_adjusted
FROM (SELECT *, (mdc IS NULL OR mdc NOT IN ('14', '15')) AND med_proc IS NOT NULL AND med_proc <> 'NA' AS ok FROM apr) a
JOIN vlist v ON a.period = v.period AND a.hub = v.hub AND a.visit_id = v.visit_id
GROUP BY a.period, v.coder_id
