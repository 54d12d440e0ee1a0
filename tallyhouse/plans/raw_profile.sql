-- Rows, NULLs and distinct non-NULL values of every column of the six input tables.
select * from (
    with c as (select cast(columns(*) as varchar) from source_orders)
    select 'source_orders' as table_name, column_name, count(*) as rows, count(*) - count(v) as nulls,
           count(distinct v) as distinct_values
    from c unpivot include nulls (v for column_name in (columns(*)))
    group by column_name
)
union all
select * from (
    with c as (select cast(columns(*) as varchar) from raw_customers)
    select 'raw_customers' as table_name, column_name, count(*) as rows, count(*) - count(v) as nulls,
           count(distinct v) as distinct_values
    from c unpivot include nulls (v for column_name in (columns(*)))
    group by column_name
)
union all
select * from (
    with c as (select cast(columns(*) as varchar) from raw_products)
    select 'raw_products' as table_name, column_name, count(*) as rows, count(*) - count(v) as nulls,
           count(distinct v) as distinct_values
    from c unpivot include nulls (v for column_name in (columns(*)))
    group by column_name
)
union all
select * from (
    with c as (select cast(columns(*) as varchar) from raw_shipping)
    select 'raw_shipping' as table_name, column_name, count(*) as rows, count(*) - count(v) as nulls,
           count(distinct v) as distinct_values
    from c unpivot include nulls (v for column_name in (columns(*)))
    group by column_name
)
union all
select * from (
    with c as (select cast(columns(*) as varchar) from raw_payments)
    select 'raw_payments' as table_name, column_name, count(*) as rows, count(*) - count(v) as nulls,
           count(distinct v) as distinct_values
    from c unpivot include nulls (v for column_name in (columns(*)))
    group by column_name
)
union all
select * from (
    with c as (select cast(columns(*) as varchar) from raw_web_events)
    select 'raw_web_events' as table_name, column_name, count(*) as rows, count(*) - count(v) as nulls,
           count(distinct v) as distinct_values
    from c unpivot include nulls (v for column_name in (columns(*)))
    group by column_name
)
