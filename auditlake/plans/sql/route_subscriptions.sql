-- uses: subscribed
SELECT event_id, target AS workspace_id, subscription_id, event_type, platform
FROM subscribed WHERE passes
