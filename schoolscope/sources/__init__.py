"""Reading and writing tables, staged CSV folders and the city list."""
