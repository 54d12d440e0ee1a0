-- Latest version of each product.
select * exclude (rn)
from (
    select *, row_number() over (partition by product_id order by ingestion_ts desc) as rn
    from raw_products
)
where rn = 1
