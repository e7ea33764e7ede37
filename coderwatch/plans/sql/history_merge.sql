-- The history after storing every period and rerunning two equals the report over all periods, each row once.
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
)
SELECT * FROM cdr_pnr
