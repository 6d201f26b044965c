"""Feature tables, class rebalancing and feature selection for credit-default models, on Spark."""

__version__ = "0.1.0"
