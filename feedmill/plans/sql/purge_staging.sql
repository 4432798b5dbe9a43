SELECT * FROM staged_packages WHERE load_date IS NULL OR load_date >= DATE '2024-03-15' - 60
