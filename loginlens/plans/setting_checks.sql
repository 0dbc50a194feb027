-- Each stored parameter set: valid when all six parameters are at least 1, else the first bad field.
WITH c AS (
    SELECT setting_id, name,
           CASE WHEN brute_force_threshold IS NULL OR brute_force_threshold < 1 THEN 'brute_force_threshold'
                WHEN brute_force_window_minutes IS NULL OR brute_force_window_minutes < 1 THEN 'brute_force_window_minutes'
                WHEN spray_user_threshold IS NULL OR spray_user_threshold < 1 THEN 'spray_user_threshold'
                WHEN spray_window_minutes IS NULL OR spray_window_minutes < 1 THEN 'spray_window_minutes'
                WHEN success_failure_threshold IS NULL OR success_failure_threshold < 1 THEN 'success_failure_threshold'
                WHEN success_window_minutes IS NULL OR success_window_minutes < 1 THEN 'success_window_minutes'
           END AS bad
    FROM detection_settings
)
SELECT setting_id, name, bad IS NULL AS valid, CASE WHEN bad IS NOT NULL THEN bad || ' must be at least 1' END AS error FROM c
