-- Facility pooled rates per file above the file's low-volume cut, with spreads and goal gaps.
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
fgg_kept AS (
    SELECT p.*, trim(p.facility) AS fac_name
    FROM pf p JOIN (SELECT path, quantile_cont(accepted, 0.1) AS cut FROM pf WHERE not_gt GROUP BY path) c ON p.path = c.path
    WHERE p.not_gt AND trim(p.facility) <> '---' AND p.accepted > c.cut
),
fgg_fac AS (
    SELECT period, hub, path, fac_name AS facility, ip_op, dx_px,
        round_even(min(pct_precision), 2) AS prcn_min, round_even(max(pct_precision), 2) AS prcn_max, round_even(stddev_samp(pct_precision), 2) AS prcn_sd,
        round_even(min(pct_recall), 2) AS rcl_min, round_even(max(pct_recall), 2) AS rcl_max, round_even(stddev_samp(pct_recall), 2) AS rcl_sd,
        sum(coalesce(all_suggested, 0))::BIGINT AS all_suggested, sum(coalesce(accepted, 0))::BIGINT AS accepted,
        sum(coalesce(all_coded, 0))::BIGINT AS all_coded, sum(coalesce(from_cac, 0))::BIGINT AS from_cac,
        100.0 * sum(coalesce(accepted, 0)) / NULLIF(sum(coalesce(all_suggested, 0)), 0) AS p,
        100.0 * sum(coalesce(from_cac, 0)) / NULLIF(sum(coalesce(all_coded, 0)), 0) AS r
    FROM fgg_kept GROUP BY period, hub, path, fac_name, ip_op, dx_px
),
fgg AS (
    SELECT f.period, f.hub, f.path, f.facility, f.ip_op, f.dx_px, f.prcn_min, f.prcn_max, f.prcn_sd, f.rcl_min, f.rcl_max, f.rcl_sd,
        f.all_suggested, f.accepted, f.all_coded, f.from_cac, (CASE WHEN (f.all_suggested) <> 0 THEN (CASE WHEN 2 * (((f.accepted)::BIGINT * 10000) % ((f.all_suggested)::BIGINT)) > ((f.all_suggested)::BIGINT) THEN (((f.accepted)::BIGINT * 10000) // ((f.all_suggested)::BIGINT)) + 1 WHEN 2 * (((f.accepted)::BIGINT * 10000) % ((f.all_suggested)::BIGINT)) = ((f.all_suggested)::BIGINT) THEN (((f.accepted)::BIGINT * 10000) // ((f.all_suggested)::BIGINT)) + (((f.accepted)::BIGINT * 10000) // ((f.all_suggested)::BIGINT)) % 2 ELSE (((f.accepted)::BIGINT * 10000) // ((f.all_suggested)::BIGINT)) END) / 100.0 END) AS precision,
        (CASE WHEN (f.all_coded) <> 0 THEN (CASE WHEN 2 * (((f.from_cac)::BIGINT * 10000) % ((f.all_coded)::BIGINT)) > ((f.all_coded)::BIGINT) THEN (((f.from_cac)::BIGINT * 10000) // ((f.all_coded)::BIGINT)) + 1 WHEN 2 * (((f.from_cac)::BIGINT * 10000) % ((f.all_coded)::BIGINT)) = ((f.all_coded)::BIGINT) THEN (((f.from_cac)::BIGINT * 10000) // ((f.all_coded)::BIGINT)) + (((f.from_cac)::BIGINT * 10000) // ((f.all_coded)::BIGINT)) % 2 ELSE (((f.from_cac)::BIGINT * 10000) // ((f.all_coded)::BIGINT)) END) / 100.0 END) AS recall,
        h.prcn_mean_hub, h.prcn_max_hub, h.prcn_sd_hub, h.rcl_mean_hub, h.rcl_max_hub, h.rcl_sd_hub,
        round_even((CASE WHEN (f.all_suggested) <> 0 THEN (CASE WHEN 2 * (((f.accepted)::BIGINT * 10000) % ((f.all_suggested)::BIGINT)) > ((f.all_suggested)::BIGINT) THEN (((f.accepted)::BIGINT * 10000) // ((f.all_suggested)::BIGINT)) + 1 WHEN 2 * (((f.accepted)::BIGINT * 10000) % ((f.all_suggested)::BIGINT)) = ((f.all_suggested)::BIGINT) THEN (((f.accepted)::BIGINT * 10000) // ((f.all_suggested)::BIGINT)) + (((f.accepted)::BIGINT * 10000) // ((f.all_suggested)::BIGINT)) % 2 ELSE (((f.accepted)::BIGINT * 10000) // ((f.all_suggested)::BIGINT)) END) / 100.0 END) - 75, 2) AS prcn_from_goal, round_even((CASE WHEN (f.all_coded) <> 0 THEN (CASE WHEN 2 * (((f.from_cac)::BIGINT * 10000) % ((f.all_coded)::BIGINT)) > ((f.all_coded)::BIGINT) THEN (((f.from_cac)::BIGINT * 10000) // ((f.all_coded)::BIGINT)) + 1 WHEN 2 * (((f.from_cac)::BIGINT * 10000) % ((f.all_coded)::BIGINT)) = ((f.all_coded)::BIGINT) THEN (((f.from_cac)::BIGINT * 10000) // ((f.all_coded)::BIGINT)) + (((f.from_cac)::BIGINT * 10000) // ((f.all_coded)::BIGINT)) % 2 ELSE (((f.from_cac)::BIGINT * 10000) // ((f.all_coded)::BIGINT)) END) / 100.0 END) - 75, 2) AS rcl_from_goal
    FROM fgg_fac f
    LEFT JOIN (
        SELECT k.path, round_even(avg(x.p), 2) AS prcn_mean_hub, round_even(max(x.p), 2) AS prcn_max_hub, round_even(stddev_samp(x.p), 2) AS prcn_sd_hub,
            round_even(avg(x.r), 2) AS rcl_mean_hub, round_even(max(x.r), 2) AS rcl_max_hub, round_even(stddev_samp(x.r), 2) AS rcl_sd_hub
        FROM fgg_kept k JOIN fgg_fac x ON k.path = x.path AND k.fac_name = x.facility
        GROUP BY k.path
    ) h ON f.path = h.path
)
SELECT * FROM fgg
