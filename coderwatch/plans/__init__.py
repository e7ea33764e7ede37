"""The reports. Each is a DataFrame -> DataFrame function over current export rows and lookups."""
