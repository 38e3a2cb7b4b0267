"""Restartable loads that maintain the bronze, quarantine, silver and gold tables of the orders feed."""
