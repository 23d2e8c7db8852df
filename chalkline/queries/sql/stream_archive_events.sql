SELECT *, coalesce(ts, received_at)::DATE AS event_date FROM {{_deliveries}}
