"""Reading and writing: stored input tables, landed CSV and JSON Lines files,
the payments HTTP data source, JDBC, and the layered warehouse catalog."""
