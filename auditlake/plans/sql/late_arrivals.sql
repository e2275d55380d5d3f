-- uses: logged
SELECT event_id, platform, event_type, "timestamp", created_at,
       epoch_us(created_at) - epoch_us("timestamp") AS lag_micros,
       (make_timestamp(epoch_us(created_at))::DATE - event_date)::INTEGER AS days_late
FROM logged WHERE lag_micros > 3600000000
