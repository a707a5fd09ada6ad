"""Output sinks for dated reports, maintained tables, workbooks and validation problems."""
