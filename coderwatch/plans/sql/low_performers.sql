-- Per file, coders above the volume cut with a rate at most 55 beside their lead facility's coders.
WITH cur_pnr AS (
    SELECT DISTINCT t.*
    FROM pnr_export t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM pnr_export m WHERE m.path = t.path)
),
pf AS (
    SELECT *, CASE WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_ip(_|$)') THEN 'Ip' WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_op(_|$)') THEN 'Op' END AS ip_op, CASE WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_dx(_|$)') THEN 'Dx' WHEN regexp_matches(regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1), '_px(_|$)') THEN 'Px' END AS dx_px, CASE WHEN regexp_matches(reviewer, '\(([^)]*)\)') THEN trim(regexp_extract(reviewer, '\(([^)]*)\)', 1)) END AS coder_id,
        trim(reviewer) IS DISTINCT FROM 'Grand Totals' AS not_gt, trim(facility) = '---' AS is_sub
    FROM cur_pnr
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
cands AS (
    SELECT p.*, c.cut, l.fac
    FROM pf p JOIN (SELECT path, quantile_cont(all_suggested, 0.25) AS cut FROM pf WHERE not_gt GROUP BY path) c ON p.path = c.path
    LEFT JOIN lead l ON p.period = l.period AND p.coder_id IS NOT DISTINCT FROM l.coder_id
    WHERE p.not_gt AND p.is_sub
),
by_metric AS (
    SELECT *, 'precision' AS metric, all_suggested AS volume, pct_precision AS value, accepted AS hits FROM cands WHERE all_suggested > cut
    UNION ALL
    SELECT *, 'recall', all_coded, pct_recall, from_cac FROM cands WHERE all_coded > cut
)
SELECT period, hub, path, ip_op, dx_px, metric, row_no, coder_id, fac, volume, hits, value AS rate, fac_max, fac_mean
FROM (
    SELECT *, max(value) OVER w AS fac_max, avg(value) OVER w AS fac_mean FROM by_metric WHERE fac IS NOT NULL
    WINDOW w AS (PARTITION BY path, metric, fac)
) WHERE value <= 55
