-- One manifest row per table and file: latest export, exports, rows and repeats of the latest export.
SELECT 'pnr_export' AS table_name, path, any_value(period) FILTER (WHERE exported_at = l) AS period,
        any_value(hub) FILTER (WHERE exported_at = l) AS hub, max(exported_at) AS exported_at, count(DISTINCT exported_at) AS exports,
        count(DISTINCT row_no) FILTER (WHERE exported_at = l) AS n_rows,
        count(*) FILTER (WHERE exported_at = l) - count(DISTINCT row_no) FILTER (WHERE exported_at = l) AS repeats
    FROM (SELECT *, max(exported_at) OVER (PARTITION BY path) AS l FROM pnr_export) GROUP BY path UNION ALL SELECT 'code_pnr_export' AS table_name, path, any_value(period) FILTER (WHERE exported_at = l) AS period,
        any_value(hub) FILTER (WHERE exported_at = l) AS hub, max(exported_at) AS exported_at, count(DISTINCT exported_at) AS exports,
        count(DISTINCT row_no) FILTER (WHERE exported_at = l) AS n_rows,
        count(*) FILTER (WHERE exported_at = l) - count(DISTINCT row_no) FILTER (WHERE exported_at = l) AS repeats
    FROM (SELECT *, max(exported_at) OVER (PARTITION BY path) AS l FROM code_pnr_export) GROUP BY path UNION ALL SELECT 'entry_cells' AS table_name, path, any_value(period) FILTER (WHERE exported_at = l) AS period,
        any_value(hub) FILTER (WHERE exported_at = l) AS hub, max(exported_at) AS exported_at, count(DISTINCT exported_at) AS exports,
        count(DISTINCT row_no) FILTER (WHERE exported_at = l) AS n_rows,
        count(*) FILTER (WHERE exported_at = l) - count(DISTINCT row_no) FILTER (WHERE exported_at = l) AS repeats
    FROM (SELECT *, max(exported_at) OVER (PARTITION BY path) AS l FROM entry_cells) GROUP BY path UNION ALL SELECT 'query_export' AS table_name, path, any_value(period) FILTER (WHERE exported_at = l) AS period,
        any_value(hub) FILTER (WHERE exported_at = l) AS hub, max(exported_at) AS exported_at, count(DISTINCT exported_at) AS exports,
        count(DISTINCT row_no) FILTER (WHERE exported_at = l) AS n_rows,
        count(*) FILTER (WHERE exported_at = l) - count(DISTINCT row_no) FILTER (WHERE exported_at = l) AS repeats
    FROM (SELECT *, max(exported_at) OVER (PARTITION BY path) AS l FROM query_export) GROUP BY path UNION ALL SELECT 'hac_export' AS table_name, path, any_value(period) FILTER (WHERE exported_at = l) AS period,
        any_value(hub) FILTER (WHERE exported_at = l) AS hub, max(exported_at) AS exported_at, count(DISTINCT exported_at) AS exports,
        count(DISTINCT row_no) FILTER (WHERE exported_at = l) AS n_rows,
        count(*) FILTER (WHERE exported_at = l) - count(DISTINCT row_no) FILTER (WHERE exported_at = l) AS repeats
    FROM (SELECT *, max(exported_at) OVER (PARTITION BY path) AS l FROM hac_export) GROUP BY path UNION ALL SELECT 'visit_export' AS table_name, path, any_value(period) FILTER (WHERE exported_at = l) AS period,
        any_value(hub) FILTER (WHERE exported_at = l) AS hub, max(exported_at) AS exported_at, count(DISTINCT exported_at) AS exports,
        count(DISTINCT row_no) FILTER (WHERE exported_at = l) AS n_rows,
        count(*) FILTER (WHERE exported_at = l) - count(DISTINCT row_no) FILTER (WHERE exported_at = l) AS repeats
    FROM (SELECT *, max(exported_at) OVER (PARTITION BY path) AS l FROM visit_export) GROUP BY path UNION ALL SELECT 'cmi_export' AS table_name, path, any_value(period) FILTER (WHERE exported_at = l) AS period,
        any_value(hub) FILTER (WHERE exported_at = l) AS hub, max(exported_at) AS exported_at, count(DISTINCT exported_at) AS exports,
        count(DISTINCT row_no) FILTER (WHERE exported_at = l) AS n_rows,
        count(*) FILTER (WHERE exported_at = l) - count(DISTINCT row_no) FILTER (WHERE exported_at = l) AS repeats
    FROM (SELECT *, max(exported_at) OVER (PARTITION BY path) AS l FROM cmi_export) GROUP BY path UNION ALL SELECT 'prod_export' AS table_name, path, any_value(period) FILTER (WHERE exported_at = l) AS period,
        any_value(hub) FILTER (WHERE exported_at = l) AS hub, max(exported_at) AS exported_at, count(DISTINCT exported_at) AS exports,
        count(DISTINCT row_no) FILTER (WHERE exported_at = l) AS n_rows,
        count(*) FILTER (WHERE exported_at = l) - count(DISTINCT row_no) FILTER (WHERE exported_at = l) AS repeats
    FROM (SELECT *, max(exported_at) OVER (PARTITION BY path) AS l FROM prod_export) GROUP BY path UNION ALL SELECT 'code_listing' AS table_name, path, any_value(period) FILTER (WHERE exported_at = l) AS period,
        any_value(hub) FILTER (WHERE exported_at = l) AS hub, max(exported_at) AS exported_at, count(DISTINCT exported_at) AS exports,
        count(DISTINCT row_no) FILTER (WHERE exported_at = l) AS n_rows,
        count(*) FILTER (WHERE exported_at = l) - count(DISTINCT row_no) FILTER (WHERE exported_at = l) AS repeats
    FROM (SELECT *, max(exported_at) OVER (PARTITION BY path) AS l FROM code_listing) GROUP BY path
