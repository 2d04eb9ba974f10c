-- The characters that stripping removes: U+0000 to U+0020.
SELECT string_agg(chr(code::INT), '') AS characters FROM range(33) AS codes(code)
