-- Each claim with its payment and the term in force when it occurred.
-- uses: claim_rows
SELECT claim_id, c.certificate_number, occurrence_date, paid,
       (SELECT t.id FROM certificates m JOIN terms t ON t.certificate_number = m.id
        WHERE m.numero_certificado = c.certificate_number
          AND t.fecha_inicio_vigencia <= occurrence_date AND t.fecha_fin_periodo > occurrence_date
        ORDER BY t.fecha_inicio_vigencia DESC, t.id DESC
        LIMIT 1) AS term_id
FROM claim_rows c
