"""Statistical models of bookings and traders, fitted and applied on Spark."""
