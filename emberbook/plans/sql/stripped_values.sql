SELECT * REPLACE (trim(value_text, (FROM blanks)) AS value_text) FROM field_value
