"""End-to-end jobs that combine operators, validate the results and publish them."""
