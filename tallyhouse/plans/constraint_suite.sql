-- The ten constraint tests with their pass flag.
select model, column_name, test, failures, failures = 0 as passed
from (
    select model, column_name, 'not_null' as test, failures from not_null_test
    union all
    select model, column_name, 'unique', failures from unique_test
    union all
    select model, column_name, 'relationships', failures from relationship_test
)
