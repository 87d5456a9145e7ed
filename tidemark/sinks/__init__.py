"""Writers: files and JDBC databases."""
