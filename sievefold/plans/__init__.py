"""End-to-end jobs. Each takes datasets and options, and returns a `Report`."""
