-- uses: access_columns
SELECT access_columns.*
FROM access_lines JOIN access_columns USING (source, seq)
