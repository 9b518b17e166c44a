-- All events with their members, numbered in date order.
-- uses: source_events
WITH resolved AS (
    SELECT e.* REPLACE (coalesce(e.member_id, holder.id) AS member_id,
                        coalesce(e.certificate_number, own.numero_certificado) AS certificate_number)
    FROM source_events e
    LEFT JOIN certificates own ON own.id = e.member_id
    LEFT JOIN certificates holder ON holder.numero_certificado = e.certificate_number
)
SELECT row_number() OVER (ORDER BY interaction_date, interaction_id, interaction_type, member_id, certificate_number,
                                   specialty, doctor_id, cie10_code, closure_json) AS interaction_key,
       interaction_type, interaction_id, member_id, certificate_number, interaction_date, specialty, doctor_id,
       cie10_code, claim_id, closure_json, _ingested_at,
       year(interaction_date) AS year, month(interaction_date) AS month, dayofweek(interaction_date) AS day_of_week
FROM resolved
