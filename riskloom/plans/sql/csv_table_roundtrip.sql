-- A table written as headed CSV and read back under its declared schema equals the table.
SELECT * FROM previous_application
