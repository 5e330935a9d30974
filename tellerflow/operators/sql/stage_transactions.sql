-- Transaction rows as raw text.
SELECT client_number, account_number, event_date, product_type, channel, transaction_type, amount
FROM activity_extract
WHERE lower(trim(event_type, ' ')) = 'transaction'
