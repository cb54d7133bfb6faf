SELECT DISTINCT record_id, machine_id, topic_type, state_id, topic_id, ts, sent, state_name
FROM site_messages
LEFT JOIN (
    VALUES (500, 1, 'NOT_REQUIRED'), (500, 2, 'MISSING'), (500, 3, 'INSTALLED'),
           (300, 1, 'COMPLIANT'), (300, 2, 'NONCOMPLIANT'),
           (302, 1, 'ACTIVATED'), (302, 2, 'SUCCESS'), (302, 3, 'FAILED')
) states(topic_type, state_id, state_name) USING (topic_type, state_id)
WHERE kind = 'state' AND contains(lower(topic_id), '5eed0001-0a0b-4c0d-8e0f-00000000c0de')
