-- Value shapes per column: ASCII digits to 9, capitals to A, small letters to a.
WITH shaped AS (
    SELECT 'client_number' AS column_name, client_number AS v FROM activity_extract
    UNION ALL SELECT 'mobile_number', mobile_number FROM activity_extract
    UNION ALL SELECT 'date_of_birth', date_of_birth FROM activity_extract
    UNION ALL SELECT 'signup_date', signup_date FROM activity_extract
    UNION ALL SELECT 'event_date', event_date FROM activity_extract
    UNION ALL SELECT 'account_number', account_number FROM activity_extract
    UNION ALL SELECT 'amount', amount FROM activity_extract
)
SELECT column_name,
       translate(v, '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz',
                 '9999999999AAAAAAAAAAAAAAAAAAAAAAAAAAaaaaaaaaaaaaaaaaaaaaaaaaaa') AS shape,
       count(*) AS row_count
FROM shaped
GROUP BY 1, 2
