"""Business reports on the silver layer."""
