"""End-to-end jobs that read raw TSV files and write CSV reports."""
