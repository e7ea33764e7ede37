-- Visits per coder in the visit listing against visits coded in the productivity report.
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
)
SELECT coalesce(l.period, p.period) AS period, coalesce(l.hub, p.hub) AS hub,
    coalesce(l.coder_id, p.coder_id) AS coder_id, l.listing_visits, p.prod_visits, l.listing_visits - p.prod_visits AS diff
FROM (SELECT period, hub, coder_id, count(DISTINCT visit_id) AS listing_visits FROM vlist GROUP BY ALL) l
FULL JOIN (SELECT period, hub, coder_id, sum(visits_coded) AS prod_visits FROM prod
           WHERE ip_op = 'Ip' AND coder_id IS NOT NULL GROUP BY ALL) p
    ON l.period = p.period AND l.hub = p.hub AND l.coder_id IS NOT DISTINCT FROM p.coder_id
