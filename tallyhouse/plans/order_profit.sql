-- Net revenue less goods at the cost price of the order's time (the first one for earlier orders).
with periods as (
    select *, row_number() over (partition by product_id order by valid_from) as n
    from product_price_history
),
priced as (
    select o.*, p.cost_price
    from clean_orders o
    left join periods p
      on o.product_id = p.product_id
     and (p.n = 1 or p.valid_from <= o.order_timestamp)
     and (p.valid_to is null or o.order_timestamp < p.valid_to)
)
select order_id, product_id, order_date, quantity * unit_price - discount_amount as gross_revenue, cost_price,
       quantity * cost_price as goods_cost,
       quantity * unit_price - discount_amount - quantity * cost_price as profit
from (select * replace (case when order_timestamp is null then null else cost_price end as cost_price) from priced)
qualify row_number() over (partition by order_id) = 1
