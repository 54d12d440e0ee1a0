-- Rows of the source order table.
select count(*) as orders_rows from source_orders
