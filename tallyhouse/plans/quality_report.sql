-- The four staging checks by name.
select 'duplicate_orders' as check_name, violations from duplicate_orders where scope = 'staging'
union all
select 'invalid_ship_dates', violations from invalid_ship_dates where scope = 'staging'
union all
select 'future_orders', violations from future_orders
union all
select 'negative_payments', violations from negative_payments where scope = 'staging'
