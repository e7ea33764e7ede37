-- Current precision export rows breaking a count or rate rule, one row per rule broken.
WITH cur_pnr AS (
    SELECT DISTINCT t.*
    FROM pnr_export t
    WHERE t.exported_at = (SELECT max(m.exported_at) FROM pnr_export m WHERE m.path = t.path)
)
SELECT path, row_no, period, hub, rule FROM (
    SELECT path, row_no, period, hub, 'blank_count' AS rule FROM cur_pnr
    WHERE all_suggested IS NULL OR accepted IS NULL OR all_coded IS NULL
    UNION ALL
    SELECT path, row_no, period, hub, 'accepted_exceeds' FROM cur_pnr
    WHERE coalesce(accepted > all_suggested, false) OR coalesce(accepted > all_coded, false)
    UNION ALL
    SELECT path, row_no, period, hub, 'rate_mismatch' FROM cur_pnr
    WHERE (accepted IS NOT NULL AND all_suggested IS NOT NULL AND (
              (all_suggested > 0 AND (pct_precision IS NULL OR abs(pct_precision - 100.0 * accepted / all_suggested) > 0.01))
              OR (all_suggested = 0 AND pct_precision IS NOT NULL)))
       OR (accepted IS NOT NULL AND all_coded IS NOT NULL AND (
              (all_coded > 0 AND (pct_recall IS NULL OR abs(pct_recall - 100.0 * accepted / all_coded) > 0.01))
              OR (all_coded = 0 AND pct_recall IS NOT NULL)))
)
