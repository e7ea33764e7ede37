-- APR severity, MS-DRG spread, coders and productivity per facility and period.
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
),
ms AS (
    SELECT period, hub, visit_id, CASE WHEN regexp_matches(trim(drg), '^[+-]?[0-9]+$') THEN trim(drg)::INTEGER END AS msdrg, wgt AS ms_rw, alos AS ms_los, glos AS ms_glos
    FROM slots WHERE grouper = 'MSDRG'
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
)
SELECT b.period, b.facility, coalesce(s.apr_visits, 0) AS apr_visits, s.soi_avg, s.rom_avg, s.soirom_avg,
    coalesce(m.ms_visits, 0) AS ms_visits, coalesce(m.ms_drgs, 0) AS ms_drgs, b.coders, p.total_minutes, p.visits_coded
FROM (SELECT period, facility, count(DISTINCT coder_id) AS coders FROM vlist GROUP BY ALL) b
LEFT JOIN (
    SELECT a.period, v.facility, count(*) AS apr_visits, avg(a.soi) AS soi_avg, avg(a.rom) AS rom_avg, avg(a.soi + a.rom) AS soirom_avg
    FROM apr a LEFT JOIN vlist v ON a.period = v.period AND a.hub = v.hub AND a.visit_id = v.visit_id
    WHERE (a.mdc IS NULL OR a.mdc NOT IN ('14', '15')) AND a.med_proc IS NOT NULL AND a.med_proc <> 'NA'
    GROUP BY ALL
) s ON b.period = s.period AND b.facility IS NOT DISTINCT FROM s.facility
LEFT JOIN (
    SELECT m.period, v.facility, count(*) AS ms_visits, count(DISTINCT m.msdrg) AS ms_drgs
    FROM ms m JOIN vlist v ON m.period = v.period AND m.hub = v.hub AND m.visit_id = v.visit_id GROUP BY ALL
) m ON b.period = m.period AND b.facility IS NOT DISTINCT FROM m.facility
LEFT JOIN (
    SELECT p.period, l.facility, sum(p.total_minutes) AS total_minutes, sum(p.visits_coded) AS visits_coded
    FROM prod p JOIN lead l ON p.period = l.period AND p.coder_id = l.coder_id WHERE p.ip_op = 'Ip' GROUP BY ALL
) p ON b.period = p.period AND b.facility IS NOT DISTINCT FROM p.facility
