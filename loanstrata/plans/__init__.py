"""The bronze, silver and gold layers of the data lake and the jobs that refresh them."""
