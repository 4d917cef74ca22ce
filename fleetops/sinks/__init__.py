"""Writers: plan tables, CSV exports, JSON-lines logs and file copies."""
