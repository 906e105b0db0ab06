"""The 27 hotel data marts and the jobs that publish them."""
