"""Predictive models trained on historical fleet data."""
