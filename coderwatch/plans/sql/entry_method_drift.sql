-- Per period and hub, how many files list each method of the period's method set.
WITH cur_entry AS (
    SELECT DISTINCT t.*
    FROM entry_cells t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM entry_cells m WHERE m.path = t.path)
),
drift_files AS (
    SELECT period, hub, count(DISTINCT path) AS files FROM cur_entry GROUP BY period, hub
),
drift_listed AS (
    SELECT DISTINCT period, hub, path, trim(raw) AS method
    FROM (SELECT period, hub, path, unnest(cells) AS raw, generate_subscripts(cells, 1) - 1 AS pos FROM cur_entry WHERE row_no = 11)
    WHERE pos >= 1 AND trim(raw) <> ''
)
SELECT f.period, f.hub, m.method, f.files, coalesce(w.n, 0)::BIGINT AS with_method,
    f.files - coalesce(w.n, 0) AS missing
FROM drift_files f
JOIN (SELECT DISTINCT period, method FROM drift_listed) m ON f.period = m.period
LEFT JOIN (SELECT period, hub, method, count(*) AS n FROM drift_listed GROUP BY period, hub, method) w
    ON f.period = w.period AND f.hub = w.hub AND m.method = w.method
