"""Reading and writing storage: raw tables, landing files, saved pages and sinks."""
