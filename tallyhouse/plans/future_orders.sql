-- Staged orders after the run clock 2026-09-01 00:00:00.
select count(*) filter (where order_timestamp > timestamp '2026-09-01 00:00:00') as violations
from clean_orders
