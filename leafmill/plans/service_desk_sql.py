"""The service-desk queries in DuckDB SQL."""

WITH_RECORDS = r"""
    WITH incidents AS (SELECT DISTINCT * FROM incident_requests),
    callbacks AS (
        SELECT DISTINCT *, regexp_replace(phone_number, '\P{Nd}', '', 'g') AS digits,
               if(length(digits) >= 10, digits, '9999999999') AS clean_number,
               coalesce(skill, 4354630) AS queue
        FROM callback_requests
    ),
    replies AS (
        SELECT DISTINCT *, CASE
            WHEN status_code IS NULL AND exception_kind = 'request' THEN 'request_error'
            WHEN status_code IS NULL THEN 'unexpected_error'
            WHEN status_code NOT BETWEEN 200 AND 299 THEN 'http_error'
            WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN 'success'
            ELSE 'unexpected_error'
        END AS outcome,
        if(outcome = 'success', body, NULL) AS good_body,
        if(outcome = 'http_error', status_code, NULL) AS error_code
        FROM service_replies
    ),
    routes AS (
        SELECT choice AS incident_type, skill FROM field_choices WHERE field_name = 'incident_type'
    ),
    given AS (
        SELECT request_id, field_name, given_value FROM incidents
        UNPIVOT INCLUDE NULLS (given_value FOR field_name IN (
            email, symptom, incident_type, urgency, impact, category, service, source
        ))
    ),
    problems AS (
        SELECT request_id, given.field_name, CASE
            WHEN given_value IS NULL AND given.field_name NOT IN ('urgency', 'source')
                THEN 'missing'
            WHEN given_value IS NOT NULL AND given.field_name NOT IN ('email', 'symptom')
                AND choice IS NULL THEN 'not_allowed'
        END AS problem, given_value
        FROM given LEFT JOIN field_choices
            ON given.field_name = field_choices.field_name AND given_value = choice
        WHERE problem IS NOT NULL
    )
"""

INCIDENT_VALIDATION = f"{WITH_RECORDS} SELECT * FROM problems"

INCIDENT_PAYLOADS = f"""{WITH_RECORDS}
    SELECT request_id, coalesce(urgency, 'Medium') AS urgency, coalesce(source, 'Chat') AS source,
           coalesce(subject <> '', false) AS has_subject,
           incident_type || if(has_subject, ': ' || subject, '') AS final_subject,
           json_merge_patch('{{}}', json_object(
               'email', email, 'incident_type', incident_type, 'symptom', symptom,
               'impact', impact, 'category', category, 'service', service,
               'urgency', coalesce(urgency, 'Medium'), 'source', coalesce(source, 'Chat'),
               'subject', nullif(subject, '')
           ))::VARCHAR AS payload
    FROM incidents
    WHERE request_id NOT IN (SELECT request_id FROM problems WHERE problem = 'missing')
"""

CALLBACK_PAYLOADS = f"""{WITH_RECORDS}
    SELECT request_id,
           CASE WHEN digits IS NULL THEN 'missing' WHEN length(digits) < 10 THEN 'too_short'
                ELSE 'ok' END AS phone_status,
           clean_number AS phone_number, queue AS skill,
           json_object('phoneNumber', clean_number, 'skill', queue)::VARCHAR AS payload
    FROM callbacks
"""

CALLBACK_ROUTING = f"""{WITH_RECORDS}
    SELECT request_id, email, incident_type, impact, coalesce(routes.skill, 4354630) AS skill,
           routes.skill IS NULL AS used_default
    FROM incidents LEFT JOIN routes USING (incident_type) WHERE impact IN ('High', 'Critical')
"""

REPLY_PARSING = f"""{WITH_RECORDS}
    SELECT reply_id, outcome = 'success' AS success, good_body ->> 'message' AS message,
           if(endpoint = 'callbacks', good_body ->> 'contactId', NULL) AS contact_id,
           CASE WHEN endpoint = 'callbacks' THEN good_body ->> 'data'
                WHEN NOT json_exists(good_body, '$.incident_data') THEN '{{}}'
                ELSE good_body ->> 'incident_data' END AS details,
           CASE WHEN outcome = 'success' THEN NULL
                WHEN outcome = 'http_error' THEN concat('HTTP error ', error_code, ': ', body)
                WHEN outcome = 'request_error' THEN concat('Request error: ', exception_message)
                WHEN replies.status_code IS NULL
                    THEN concat('Unexpected error: ', exception_message)
                ELSE 'Unexpected error: body is not a JSON object' END AS error,
           error_code AS status_code
    FROM replies
"""

DELIVERY_DAILY_SUMMARY = f"""{WITH_RECORDS}
    SELECT endpoint, make_timestamp(epoch_us(replied_at))::DATE AS day, count(*) AS replies,
           count(DISTINCT request_id) AS requests,
           count(*) FILTER (outcome = 'success') AS successes,
           count(*) FILTER (outcome = 'http_error') AS http_errors,
           count(*) FILTER (outcome = 'request_error') AS request_errors,
           count(*) FILTER (outcome = 'unexpected_error') AS unexpected_errors,
           count(*) FILTER (outcome <> 'success') / count(*) AS failure_share
    FROM replies GROUP BY endpoint, day
"""

DELIVERY_BACKLOG = f"""{WITH_RECORDS},
    requests AS (
        SELECT 'incidents' AS endpoint, request_id, requested_at FROM incidents
        UNION ALL SELECT 'callbacks', request_id, requested_at FROM callbacks
    )
    SELECT endpoint, request_id, requested_at, count(reply_id) AS attempts,
           coalesce(last(outcome ORDER BY replied_at, reply_id), 'no_reply') AS last_outcome,
           max(replied_at) AS last_replied_at
    FROM requests LEFT JOIN replies USING (endpoint, request_id)
    GROUP BY endpoint, request_id, requested_at HAVING count(good_body) = 0
"""

ESCALATION_FOLLOW_UP = f"""{WITH_RECORDS},
    delivered AS (SELECT endpoint, request_id FROM replies WHERE outcome = 'success')
    SELECT i.request_id, i.impact,
           i.request_id IN (SELECT request_id FROM delivered WHERE endpoint = 'incidents')
               AS ticket_created,
           count(c.request_id) AS callbacks,
           count(*) FILTER (
               c.request_id IN (SELECT request_id FROM delivered WHERE endpoint = 'callbacks')
           ) AS queued_callbacks,
           (epoch_us(min(c.requested_at)) - epoch_us(i.requested_at)) / 1e6
               AS first_callback_seconds
    FROM incidents i LEFT JOIN callbacks c ON c.incident_request_id = i.request_id
    WHERE i.impact IN ('High', 'Critical') GROUP BY i.request_id, i.impact, i.requested_at
"""
