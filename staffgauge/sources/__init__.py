"""Data sources for the input feeds: tables, folders of files, workbooks and worksheets."""
