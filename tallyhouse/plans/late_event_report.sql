-- Per event day: events, those arriving over 24 hours late, and the worst delay in hours.
select cast(e.event_timestamp as date) as event_date, count(*) as events,
       count(*) filter (where epoch_us(a.arrived_at) - epoch_us(e.event_timestamp) > 86400000000) as late_events,
       max(epoch_us(a.arrived_at) - epoch_us(e.event_timestamp)) / 3600000000.0 as max_delay_hours
from clean_web_events e
join (select event_id, min(ingestion_ts) as arrived_at from raw_web_events group by event_id) a
  on e.event_id is not distinct from a.event_id
where e.event_timestamp is not null
group by 1
