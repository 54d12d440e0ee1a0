-- The ten products most often viewed in the same sessions as each product.
with views as (
    select distinct session_id, product_id from clean_web_events
    where event_type = 'page_view' and session_id is not null and product_id is not null
),
pairs as (
    select a.product_id, b.product_id as other_product_id, count(*) as sessions
    from views a join views b on a.session_id = b.session_id and a.product_id <> b.product_id
    group by all
),
ranked as (
    select *, row_number() over (partition by product_id order by sessions desc, other_product_id) as position from pairs
)
select product_id, position, other_product_id, sessions from ranked where position <= 10
