-- Dated customer versions from raw loads, country normalized, current flagged.
with loads as (
    select customer_id, ingestion_ts,
           max(struct_pack(first_name, last_name, email, country, signup_date, customer_segment)) as v
    from (
        select customer_id, first_name, last_name, email,
               case when country is null then 'UNKNOWN'
                    else case lower(regexp_replace(country, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'))
                              when 'de' then 'GERMANY' when 'germany' then 'GERMANY'
                              when 'in' then 'INDIA' when 'india' then 'INDIA'
                              when 'france' then 'FRANCE'
                              else upper(lower(regexp_replace(country, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g')))
                         end
               end as country,
               signup_date, customer_segment, ingestion_ts
        from raw_customers
        where customer_id is not null
    )
    group by customer_id, ingestion_ts
),
starts as (
    select *, lag(v) over (partition by customer_id order by ingestion_ts) as prev
    from loads
)
select customer_id, v.first_name, v.last_name, v.email, v.country, v.signup_date, v.customer_segment,
       ingestion_ts as valid_from,
       lead(ingestion_ts) over (partition by customer_id order by ingestion_ts) as valid_to,
       lead(ingestion_ts) over (partition by customer_id order by ingestion_ts) is null as is_current
from starts
where prev is null or prev is distinct from v
