-- Queries sent, answered and agreed per queried physician and period.
WITH cur_query AS (
    SELECT DISTINCT t.*
    FROM query_export t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM query_export m WHERE m.path = t.path)
)
SELECT period, queried_md_id, min(name) AS queried_provider, count(*) AS queries,
    count(*) FILTER (WHERE answered) AS answered, count(*) FILTER (WHERE provider_response = 'Agreed') AS agreed,
    (count(*) FILTER (WHERE provider_response = 'Agreed'))::DOUBLE / NULLIF(count(*) FILTER (WHERE answered), 0) AS agree_rate,
    count(*) FILTER (WHERE answered AND (resp_md_id IS NULL OR resp_md_id IS DISTINCT FROM queried_md_id)) AS other_responder
FROM (
    SELECT period, trim(split_part(queried_provider, '(', 1)) AS name, CASE WHEN strpos(queried_provider, '(') > 0 THEN trim(regexp_extract(queried_provider, '\(([^)]*)', 1)) END AS queried_md_id, CASE WHEN strpos(responding_provider, '(') > 0 THEN trim(regexp_extract(responding_provider, '\(([^)]*)', 1)) END AS resp_md_id, provider_response,
        coalesce(trim(provider_response), '') <> '' AS answered
    FROM cur_query
    WHERE coalesce(trim(visit_id), '') <> '' AND trim(provider_response) IS DISTINCT FROM 'Withdrawn/Not Applicable'
)
GROUP BY period, queried_md_id
