-- CRM interaction rows as raw text.
SELECT client_number, event_date, channel, interaction_type, resolved_flag
FROM activity_extract
WHERE lower(trim(event_type, ' ')) = 'crm interaction'
