"""Stage runners: the bronze, silver and gold jobs and the model sweep."""
