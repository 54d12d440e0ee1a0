-- Product dimension: staged products without lineage.
select product_id, product_name, category, brand, cost_price, sale_price, is_active
from clean_products
