-- Order ids (NULL as one value) on two or more rows, in the source and in staging.
select 'source' as scope, count(*) as violations
from (select order_id from source_orders group by order_id having count(*) > 1)
union all
select 'staging', count(*)
from (select order_id from clean_orders group by order_id having count(*) > 1)
