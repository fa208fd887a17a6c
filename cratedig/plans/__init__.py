"""End-to-end jobs: the catalog dataflow, table-reading reports, and maintained tables."""
