-- The latest good row of each activity.
-- uses: checked_user_activity
SELECT activity_id, customer_id, activity_type, activity_time, _load_timestamp
FROM checked_user_activity AS checked
WHERE error_message IS NULL
QUALIFY row_number() OVER (
    PARTITION BY activity_id
    ORDER BY _load_timestamp DESC NULLS LAST,
        checked.customer_id DESC, checked.activity_type DESC, checked.activity_time DESC
) = 1
