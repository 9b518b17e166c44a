-- The codes as the sources, the model and the hand-assigned labels write them.
-- uses: source_spellings, reply_parsing
SELECT raw_code FROM source_spellings
UNION SELECT extracted_cie10 FROM reply_parsing
UNION SELECT cie10 FROM note_labels
