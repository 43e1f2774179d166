-- uses: first_lines
SELECT * FROM first_lines
