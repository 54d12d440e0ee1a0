-- Customer dimension: staged customers without lineage.
select customer_id, first_name, last_name, email, country, signup_date, customer_segment
from clean_customers
