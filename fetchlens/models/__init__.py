"""Statistical models of attempts, logins, providers and accounts, fitted and applied on Spark."""
