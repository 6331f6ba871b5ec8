"""Where data comes from and goes to: tables, CSV files, uploads, catalog, JDBC."""
