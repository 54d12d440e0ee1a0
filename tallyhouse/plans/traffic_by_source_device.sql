-- Daily events, sessions and known visitors per traffic source and device.
select cast(event_timestamp as date) as event_date, traffic_source, device_type,
       count(*) as events, count(distinct session_id) as sessions, count(distinct customer_id) as customers
from clean_web_events
where event_timestamp is not null
group by all
