SELECT * FROM revised_rows
