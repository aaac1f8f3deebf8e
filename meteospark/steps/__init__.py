"""Individual steps of the daily job, exposed as queries for inspecting intermediate results."""
