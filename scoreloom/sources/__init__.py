"""I/O for source tables, the app feed, stored results, spreadsheets and SQL warehouses."""
