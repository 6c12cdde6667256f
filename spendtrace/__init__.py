"""Marketing analytics on Spark: customer acquisition cost and lifetime value."""

__version__ = "0.1.0"
