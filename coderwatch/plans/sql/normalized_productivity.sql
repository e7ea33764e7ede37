-- Inpatient minutes per patient day and per DRG weight against the coder's group mean.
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
SELECT period, coder_id, grp, minutes, patient_days, drg_weight, min_per_day, min_per_weight,
    avg(min_per_day) OVER (PARTITION BY period, grp) AS grp_mean_per_day,
    avg(min_per_weight) OVER (PARTITION BY period, grp) AS grp_mean_per_weight,
    min_per_day <= avg(min_per_day) OVER (PARTITION BY period, grp) AS stolen_base
FROM (
    SELECT m.period, m.coder_id, l.grp, m.minutes, v.patient_days, v.drg_weight,
        m.minutes / NULLIF(v.patient_days, 0) AS min_per_day, m.minutes / NULLIF(v.drg_weight, 0) AS min_per_weight
    FROM (SELECT period, coder_id, sum(total_minutes) AS minutes FROM prod WHERE ip_op = 'Ip' AND coder_id IS NOT NULL GROUP BY ALL) m
    JOIN (SELECT period, coder_id, sum(los)::BIGINT AS patient_days, sum(wgt_1) AS drg_weight FROM vlist
          WHERE coder_id IS NOT NULL GROUP BY ALL) v ON m.period = v.period AND m.coder_id = v.coder_id
    LEFT JOIN lead l ON m.period = l.period AND m.coder_id = l.coder_id
)
