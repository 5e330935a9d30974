-- CRM rows by raw channel, interaction type and resolved flag.
SELECT channel, interaction_type, resolved_flag, count(*) AS interaction_count
FROM activity_extract
WHERE lower(trim(event_type, ' ')) = 'crm interaction'
GROUP BY channel, interaction_type, resolved_flag
