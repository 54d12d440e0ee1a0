-- Latest version of each customer, country folded to its warehouse name.
select customer_id, first_name, last_name, email,
       case when country is null then 'UNKNOWN'
            else case lower(regexp_replace(country, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'))
                      when 'de' then 'GERMANY' when 'germany' then 'GERMANY'
                      when 'in' then 'INDIA' when 'india' then 'INDIA'
                      when 'france' then 'FRANCE'
                      else upper(lower(regexp_replace(country, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g')))
                 end
       end as country,
       signup_date, customer_segment, ingestion_ts, source_file
from (
    select *, row_number() over (partition by customer_id order by ingestion_ts desc) as rn
    from raw_customers
)
where rn = 1
