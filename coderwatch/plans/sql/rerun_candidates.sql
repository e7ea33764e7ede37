-- Files that arrived or were corrected after the last run.
WITH allp AS (SELECT path, period, hub, exported_at FROM pnr_export UNION ALL SELECT path, period, hub, exported_at FROM code_pnr_export UNION ALL SELECT path, period, hub, exported_at FROM entry_cells UNION ALL SELECT path, period, hub, exported_at FROM query_export UNION ALL SELECT path, period, hub, exported_at FROM hac_export UNION ALL SELECT path, period, hub, exported_at FROM visit_export UNION ALL SELECT path, period, hub, exported_at FROM cmi_export UNION ALL SELECT path, period, hub, exported_at FROM prod_export UNION ALL SELECT path, period, hub, exported_at FROM code_listing)
SELECT path, period, hub, regexp_extract(path, '^[^_]*_[^_]*_(.*)\.xlsx$', 1) AS report, first_exported_at, latest_exported_at,
    first_exported_at <= TIMESTAMP '2019-01-31 00:00:00' AS corrected
FROM (SELECT path, any_value(period) AS period, any_value(hub) AS hub, min(exported_at) AS first_exported_at,
             max(exported_at) AS latest_exported_at FROM allp GROUP BY path)
WHERE latest_exported_at > TIMESTAMP '2019-01-31 00:00:00'
