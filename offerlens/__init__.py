"""Customer propensity analytics on Spark: predict and explain upsell conversion per contract."""

__version__ = "0.1.0"
