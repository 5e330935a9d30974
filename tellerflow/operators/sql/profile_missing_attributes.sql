-- Rows missing each client attribute (NULL or blank after trimming spaces).
SELECT count(*) FILTER (WHERE NULLIF(trim(first_name, ' '), '') IS NULL) AS missing_first_name,
       count(*) FILTER (WHERE NULLIF(trim(last_name, ' '), '') IS NULL) AS missing_last_name,
       count(*) FILTER (WHERE NULLIF(trim(email, ' '), '') IS NULL) AS missing_email,
       count(*) FILTER (WHERE NULLIF(trim(mobile_number, ' '), '') IS NULL) AS missing_mobile_number,
       count(*) FILTER (WHERE NULLIF(trim(date_of_birth, ' '), '') IS NULL) AS missing_date_of_birth,
       count(*) FILTER (WHERE NULLIF(trim(gender, ' '), '') IS NULL) AS missing_gender,
       count(*) FILTER (WHERE NULLIF(trim(province, ' '), '') IS NULL) AS missing_province,
       count(*) FILTER (WHERE NULLIF(trim(city, ' '), '') IS NULL) AS missing_city,
       count(*) FILTER (WHERE NULLIF(trim(signup_date, ' '), '') IS NULL) AS missing_signup_date
FROM activity_extract
