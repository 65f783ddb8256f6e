"""Reconcile wallet balances from multi-line service logs with Spark DataFrame jobs."""
