-- Views, carts and purchases per product, and purchases per view.
select product_id,
       count(*) filter (where event_type = 'page_view') as views,
       count(*) filter (where event_type = 'add_to_cart') as carts,
       count(*) filter (where event_type = 'purchase') as purchases,
       case when count(*) filter (where event_type = 'page_view') = 0 then null
            else count(*) filter (where event_type = 'purchase') / count(*) filter (where event_type = 'page_view') end as purchase_rate
from clean_web_events
where product_id is not null
group by product_id
