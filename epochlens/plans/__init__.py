"""Jobs over a folder of service tables: each reads the tables and returns or writes results."""
