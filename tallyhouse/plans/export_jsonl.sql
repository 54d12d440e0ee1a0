-- Raw click events as read back from a JSON Lines export: unchanged.
select * from raw_web_events
