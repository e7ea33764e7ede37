-- Expected report files that did not arrive, per hub and period.
WITH allp AS (SELECT path, period, hub, exported_at FROM pnr_export UNION ALL SELECT path, period, hub, exported_at FROM code_pnr_export UNION ALL SELECT path, period, hub, exported_at FROM entry_cells UNION ALL SELECT path, period, hub, exported_at FROM query_export UNION ALL SELECT path, period, hub, exported_at FROM hac_export UNION ALL SELECT path, period, hub, exported_at FROM visit_export UNION ALL SELECT path, period, hub, exported_at FROM cmi_export UNION ALL SELECT path, period, hub, exported_at FROM prod_export UNION ALL SELECT path, period, hub, exported_at FROM code_listing)
SELECT g.period, g.hub, g.report
FROM (SELECT DISTINCT p.period, h.hub, r.report
      FROM (SELECT DISTINCT period FROM allp) p, (SELECT DISTINCT hub FROM facilities) h, (VALUES ('CAC001_ip_dx'), ('CAC001_ip_px'), ('CAC001_op_dx'), ('CAC001_op_px'), ('CAC003_ip_cdr'), ('CAC003_ip_fac'), ('CAC003_op_cdr'), ('CAC003_op_fac'), ('CAC007_ip_dx_cdr'), ('CAC007_ip_dx_fac'), ('CAC007_ip_px_cdr'), ('CAC007_ip_px_fac'), ('CAC007_op_dx_cdr'), ('CAC007_op_dx_fac'), ('CAC007_op_px_cdr'), ('CAC007_op_px_fac'), ('CDI09d'), ('IP003_mcr'), ('IP004'), ('IPPlus001'), ('Prod016_ip'), ('Prod016_op'), ('CAC008')) r(report)) g
WHERE NOT EXISTS (SELECT 1 FROM allp a WHERE a.path = g.period || '_' || g.hub::VARCHAR || '_' || g.report || '.xlsx')
