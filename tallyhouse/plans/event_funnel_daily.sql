-- Sessions per day of their first timed event that viewed, carted and purchased.
select event_date, count(*) as sessions,
       sum(viewed) as view_sessions, sum(carted) as cart_sessions, sum(bought) as purchase_sessions,
       case when sum(viewed) = 0 then null else sum(carted) / sum(viewed) end as view_to_cart,
       case when sum(carted) = 0 then null else sum(bought) / sum(carted) end as cart_to_purchase
from (
    select session_id, cast(min(event_timestamp) as date) as event_date,
           max(case when event_type = 'page_view' then 1 else 0 end) as viewed,
           max(case when event_type = 'add_to_cart' then 1 else 0 end) as carted,
           max(case when event_type = 'purchase' then 1 else 0 end) as bought
    from clean_web_events
    where event_timestamp is not null
    group by session_id
)
group by event_date
