"""End-to-end batch jobs.

Jobs that ingest raw text take the input lines and an output directory, and parse the lines in a single pass. That
pass writes the required fields to ``<output_dir>/lines/status=loaded`` and the invalid lines, unchanged, to
``<output_dir>/lines/status=quarantined``. In strict mode, a job validates the input first and fails on an invalid line.
"""
