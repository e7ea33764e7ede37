"""Reading exports and lookups, writing histories and CSV folders, delivery checks."""
