-- Report defaults for null times, texts and numbers.
SELECT id,
       coalesce(CAST(sortgentime AS VARCHAR), '1900-01-01 00:00:00') AS sort_time,
       coalesce(CAST(receivetime AS VARCHAR), '1900-01-01 00:00:00') AS receive_time,
       coalesce(location, '') AS site, coalesce(setting, '') AS setting_code,
       coalesce(posttype, 0) AS post_type_id, coalesce(isrepeatsent, 0) AS is_repeat_sent,
       coalesce(isdelivery, 0) AS is_delivery
FROM order_snapshot
