"""Entry points that write to a warehouse: load the raw tables, build the models, or both."""
