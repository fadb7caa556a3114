"""End-to-end jobs that read stored inputs and write stored outputs."""
