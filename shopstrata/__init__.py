"""Bronze, silver and gold layers for an online shop's events, with the analytics built on them."""

__version__ = "0.1.0"
