"""Domain table and report definitions, with the jobs that load and store them."""
