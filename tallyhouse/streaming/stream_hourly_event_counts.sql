-- Hourly events, sessions and known customers per event type over deduplicated click events.
select date_trunc('hour', event_timestamp) as window_start, event_type,
       count(*) as events, count(distinct session_id) as sessions, count(distinct customer_id) as customers
from clean_web_events
where event_timestamp is not null
group by all
