"""Reading the pipeline's tables and topics; writing and reading its feeds."""
