-- Codes accepted on visits that refuse another code, against chance.
WITH cur_listing AS (
    SELECT DISTINCT t.*
    FROM code_listing t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM code_listing m WHERE m.path = t.path)
),
filled_listing AS (
    SELECT *, last_value(code_label IGNORE NULLS) OVER (PARTITION BY path ORDER BY row_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS label
    FROM cur_listing
),
sug AS (
    SELECT period, hub, path, row_no, visit_id, CASE WHEN regexp_matches(coder, '\(([^)]*)\)') THEN trim(regexp_extract(coder, '\(([^)]*)\)', 1)) END AS coder_id, pt_type, action,
        CASE trim(split_part(label, ':', 1)) WHEN 'ICD Px' THEN 'Px' WHEN 'HCPCS Px' THEN 'CPT' ELSE trim(split_part(label, ':', 1)) END AS dx_px, CASE WHEN strpos(label, ':') > 0 THEN trim(split_part(substr(label, strpos(label, ':') + 1), '-', 1)) END AS code, disch_date
    FROM filled_listing
    WHERE coalesce(trim(visit_id), '') <> '' AND trim(split_part(label, ':', 1)) IS DISTINCT FROM 'Admit Dx'
),
outcomes AS (
    SELECT period, hub, trim(visit_id) AS visit_id, dx_px, code, bool_or(action = 'Accepted') AS accepted
    FROM sug WHERE action IS NOT NULL AND dx_px IS NOT NULL AND code IS NOT NULL
    GROUP BY ALL
),
per_code AS (
    SELECT dx_px, code, count(*) FILTER (WHERE accepted) AS accepted_visits, count(*) FILTER (WHERE NOT accepted) AS refused_visits
    FROM outcomes GROUP BY ALL
),
per_type AS (
    SELECT dx_px, count(DISTINCT (period, hub, visit_id)) AS visits FROM outcomes GROUP BY dx_px
),
pairs AS (
    SELECT r.dx_px, r.code AS refused_code, a.code AS accepted_code, count(*) AS together
    FROM outcomes r JOIN outcomes a ON r.period = a.period AND r.hub = a.hub AND r.visit_id = a.visit_id AND r.dx_px = a.dx_px
    WHERE NOT r.accepted AND a.accepted
    GROUP BY ALL
)
SELECT p.*, r.refused_visits, a.accepted_visits, p.together * t.visits / (r.refused_visits * a.accepted_visits)::DOUBLE AS lift
FROM pairs p
JOIN per_code r ON p.dx_px = r.dx_px AND p.refused_code = r.code
JOIN per_code a ON p.dx_px = a.dx_px AND p.accepted_code = a.code
JOIN per_type t ON p.dx_px = t.dx_px
