SELECT * FROM csv_screening
