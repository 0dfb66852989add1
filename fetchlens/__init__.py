"""PySpark analytics for the event log of an agent that fetches from providers for its users."""

__version__ = "0.1.0"
