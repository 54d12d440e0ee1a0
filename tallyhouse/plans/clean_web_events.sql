-- Latest copy of each event id.
select * exclude (rn)
from (
    select *, row_number() over (partition by event_id order by ingestion_ts desc) as rn
    from raw_web_events
)
where rn = 1
