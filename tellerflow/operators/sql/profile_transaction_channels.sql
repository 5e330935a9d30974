-- Transaction rows per raw channel.
SELECT channel, count(*) AS transaction_count
FROM activity_extract
WHERE lower(trim(event_type, ' ')) = 'transaction'
GROUP BY channel
