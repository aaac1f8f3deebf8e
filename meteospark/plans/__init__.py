"""The daily job: clean, summarise, validate and publish."""
