"""End-to-end batch jobs: loads, daily reports, backfills, exports."""
