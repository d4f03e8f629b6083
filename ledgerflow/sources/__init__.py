"""Sources and scans: relational tables, document collections, paged API answers, cursors."""
