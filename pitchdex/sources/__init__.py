"""Data I/O: schema definitions, file readers, scratch tables and committed stores."""
