"""Reading feeds and tables: XML documents, delimited text, whole files, catalog tables."""
