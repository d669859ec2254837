"""Writers: files, keyed tables, JDBC and bus frames."""
