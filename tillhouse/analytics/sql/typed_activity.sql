-- Valid activity with its type freed of outer spaces and ASCII case.
-- uses: valid_user_activity
SELECT customer_id, activity_time, activity_time::DATE AS activity_date,
    translate(trim(activity_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS kind
FROM valid_user_activity
