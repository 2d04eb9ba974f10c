-- One text per code of the register-wide lists.
SELECT rtrim(code_type, ' ') AS code_type, rtrim(code, ' ') AS code, max(code_text) AS code_text
FROM code_list
GROUP BY 1, 2
