"""Sources: landed line listings, raw text files, JSON documents, CSV and schema files."""
