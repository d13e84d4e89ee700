"""Load jobs: staging, detail, mart, backfill, file loads and data-quality
reports, composed from the operators.  Each job takes a source folder (and,
when it stores tables, a warehouse) and returns a DataFrame."""
