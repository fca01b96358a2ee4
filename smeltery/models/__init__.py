"""Models built on the gold layer. Predictive models return holdout actuals alongside predictions."""
