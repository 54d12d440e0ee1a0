-- One summary row per session.
select session_id, min(customer_id) as customer_id,
       min(event_timestamp) as started_at, max(event_timestamp) as ended_at,
       count(*) as events,
       count(*) filter (where event_type = 'page_view') as page_views,
       count(*) filter (where event_type = 'add_to_cart') as add_to_carts,
       count(*) filter (where event_type = 'purchase') as purchases,
       (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1000000.0 as duration_seconds
from clean_web_events
group by session_id
