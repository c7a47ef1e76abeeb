"""Reading and writing tables: the relational tables, the raw landing area and the vector
collection, each published atomically as versions."""
