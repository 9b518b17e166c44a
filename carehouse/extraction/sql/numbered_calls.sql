-- Each consultation's calls in order, with what they said.
-- uses: reply_parsing
SELECT *, row_number() OVER (PARTITION BY consulta_id ORDER BY replied_at, reply_id) AS call_no,
       count(*) OVER (PARTITION BY consulta_id) AS calls
FROM reply_parsing JOIN (SELECT DISTINCT reply_id, replied_at, error_text FROM model_replies) USING (reply_id)
